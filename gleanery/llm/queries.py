"""Queries that run each operator over a full table in a directory of `<name>.parquet` tables.

The tables are `documents`, `labels`, `benchmark`, `pages`, `embeddings` and `conversations`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from gleanery.llm import personal_data, toxicity
from gleanery.llm.archive import Archive
from gleanery.llm.chat import rotate_perspectives
from gleanery.llm.decontamination import find_leaks
from gleanery.llm.frames import staging_area
from gleanery.llm.katz import train_katz
from gleanery.llm.neighbours import nearest_neighbours
from gleanery.llm.packing import tokenize_and_chunk, pack_chunks
from gleanery.llm.simhash import near_duplicate_groups
from gleanery.llm.tokenizer import Tokenizer
from gleanery.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from gleanery.llm.warc import (
    extract_header_field,
    extract_page_id,
    build_warc_records,
    read_warc,
    write_warc,
)
from gleanery.llm.word_ids import encode_corpus
from gleanery.sources.files import join_path
from gleanery.sources.tables import RUN_TIME, get_table_path
from gleanery.workspace import new_scratch_dir

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table by name, including any extra columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def archived_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, archive them by content, and summarize the rebuilt records."""
    with staging_area(spark) as staging_dir:
        warc_dir = join_path(staging_dir, "warc")
        write_warc(
            build_warc_records(load(spark, data_dir, "pages"), RUN_TIME), warc_dir
        )
        archive = Archive.create(
            read_warc(spark, warc_dir), location or new_scratch_dir(spark, "warc")
        )
    return archive.records().select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        extract_header_field("WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        extract_header_field("WARC-Target-URI").alias("target_uri"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the always-reported types."""
    base_kinds = [
        recognizer.kind for recognizer in personal_data.RECOGNIZERS if recognizer.always
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return personal_data.find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model, holding out one of five document folds."""
    train_labels = load(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return toxicity.train_toxicity(load(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic sentences and held-out flag."""
    model = toxicity_model(spark, data_dir)
    sentence_spans = transform(
        "toxic_sentences", lambda s: concat_ws(":", s["start"], s["end"])
    )
    return toxicity.score_toxicity(load(spark, data_dir, "documents"), model).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(sentence_spans, ",").alias("toxic_sentences"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and mask each conversation once per participant."""
    return rotate_perspectives(load(spark, data_dir, "conversations"))


def build_packing_layout(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        documents, Tokenizer.load(documents.sparkSession, tokenizer_path)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 2,048-token sequences."""
    return build_packing_layout(load(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate `URL_RULES` against each page's URL."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, URL_RULES)).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: overlapping words and matched items."""
    leaks = find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def katz_scores(spark: SparkSession, data_dir: str, order: int = 2) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on six of seven folds."""
    scratch_dir = new_scratch_dir(spark, "katz")
    corpus = encode_corpus(
        load(spark, data_dir, "documents"), scratch_dir, ~_in_fold(2, 7)
    )
    scores = train_katz(corpus, order, scratch_dir).score(corpus)
    return scores.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(corpus.vocabulary.frequencies.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
