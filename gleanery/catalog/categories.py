"""Suggest dataset categories from names, descriptions and tags.

The classifier is a naive Bayes model stored as a table of words and labels. Scoring joins this
table to the entries, so the full training vocabulary is used regardless of registry size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    right,
    size,
    struct,
    trim,
    when,
)

from gleanery.operators.joins import measured_lookup
from gleanery.sources.tables import load
from gleanery.workspace import checkpointed

# Additive smoothing: the pseudocount for a word never seen with a label.
_SMOOTHING = 0.1
# Decimal sums are independent of row order, which keeps the suggestions deterministic.
_EXACT_DECIMAL_TYPE = "decimal(18, 9)"
# Entries whose id ends in one of these digits are held out to measure the model's accuracy.
_HOLDOUT_ID_SUFFIXES = ("0", "5")


def suggest_categories(entries: DataFrame, train_filter: Column) -> DataFrame:
    """Add `suggested_category`, predicted from each entry's name, description and tags.

    Picks the most likely label among those that share a word with the entry, falling back to
    the most frequent label.

    Args:
        entries: registry entries, which must be unique on `id`.
        train_filter: selects the entries whose `label` is used for training. If none match,
            all suggestions are null.
    """
    text = lower(concat_ws(" ", "name", "description", "tags"))
    words = regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0)
    word = explode(words).alias("word")
    train_entries = entries.filter(train_filter)
    word_counts = checkpointed(
        train_entries.select("label", word).groupBy("word", "label").count()
    )
    label_stats = checkpointed(
        train_entries.groupBy("label").agg(
            count("*").alias("examples"), F.sum(size(words)).alias("words")
        )
    )
    vocabulary = word_counts.select("word").distinct()
    majority_class = label_stats.orderBy(desc("examples"), "label").first()

    # All vocabulary words unseen with a label share the same smoothed probability, so the model
    # stores only the log-probability gain over that baseline for observed (word, label) pairs.
    # An extra null-label row per word is used to count each entry's in-vocabulary words.
    log_prob_gain = (
        log1p(col("count") / _SMOOTHING).cast(_EXACT_DECIMAL_TYPE).alias("gain")
    )
    model = word_counts.select("word", "label", log_prob_gain).unionByName(
        vocabulary, allowMissingColumns=True
    )
    candidates = (
        measured_lookup(entries.select("id", word), model, ["word"], "inner")
        .groupBy("id", "label")
        .agg(F.sum("gain").alias("gain"), count("*").alias("known"))
        .withColumn("known", F.max("known").over(Window.partitionBy("id")))
    )
    unseen_log_prob = log(_SMOOTHING / (col("words") + _SMOOTHING * vocabulary.count()))
    log_score = log("examples") + col("known") * unseen_log_prob + col("gain")
    predictions = (
        measured_lookup(candidates.dropna(), label_stats, ["label"], "inner")
        .groupBy("id")
        .agg(F.min(struct(-log_score, "label"))["label"].alias("suggested_category"))
    )
    suggested_category = coalesce(
        "suggested_category", lit(majority_class and majority_class.label)
    )
    return entries.join(predictions, "id", "left").withColumn(
        "suggested_category", suggested_category
    )


def dataset_category_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every entry. `role` is `train`, `test` or `unfiled` (unlabelled)."""
    label = lower(trim("category"))
    is_holdout = right("id", lit(1)).isin(*_HOLDOUT_ID_SUFFIXES)
    role = when(label.isNull(), "unfiled").when(is_holdout, "test").otherwise("train")
    entries = load(spark, data_dir, "dataset_registry").withColumns(
        {"role": role, "label": label}
    )
    suggestions = suggest_categories(entries, col("role") == "train")
    return suggestions.select("id", "role", "label", "suggested_category")
