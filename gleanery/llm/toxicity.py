"""Document- and sentence-level toxicity scoring, trained on document-level labels only.

A document is a bag of sentences, and is toxic if any of them is (multiple-instance learning).
A sentence's score is a logistic function of its selected features (`cues`): words, prefixes and
suffixes. Sentence scores are combined by noisy-OR, and training maximizes the resulting likelihood
of the document labels, so the model learns to identify toxic sentences without sentence labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    when,
    xxhash64,
)

from gleanery.llm.frames import (
    load_metadata,
    save_metadata,
    staging_area,
    materialize,
    with_struct_fields,
)
from gleanery.llm.texts import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    WordBatch,
    build_byte_class_table,
    to_bytes_and_offsets,
    apply_text_udf,
    iter_batch_slices,
    sanitize_text,
)
from gleanery.sources.files import join_path

THRESHOLD = 0.5

_SENTENCE_TERMINATORS = build_byte_class_table(rb"[.!?]")
# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "“”„‘’«»…–—¡¿\u00a0"
_AFFIX_BYTE_LENGTHS = range(3, 9)
_NO_FEATURE = 0
# A feature is selected if it is at least `_MIN_LIFT` times as frequent in toxic documents as in
# non-toxic ones, and the difference is significant under a G-test (p < 0.01).
_MIN_LIFT, _MIN_EVIDENCE = 3.0, 6.63
_STEPS, _STEP_SIZE, _START_BIAS = 400, 0.2, -6.0
_TOXICITY_SCHEMA = """struct<toxicity: double,
    toxic_sentences: array<struct<start: bigint, end: bigint, score: double>>>"""


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _mix_hash(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> 32)) + salt) * np.uint64(0xBF58476D1CE4E5B9)


def _hash_features(words: pa.Array) -> np.ndarray:
    """Return a matrix of 64-bit hashes with one row per feature type and one column per word."""
    content, offsets = to_bytes_and_offsets(
        pc.utf8_trim(pc.utf8_lower(words.cast("string")), _UNICODE_PUNCTUATION)
    )
    padded = bytes(8) + content + bytes(8)
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    prefixes = byte_windows[offsets[:-1] + 8]
    suffixes = byte_windows[offsets[1:]]
    lengths = np.diff(offsets).astype(np.uint64)
    unused_bits = 64 - 8 * np.minimum(lengths, 8)
    hash_rows = [
        _mix_hash(_mix_hash(prefixes << unused_bits, lengths), suffixes >> unused_bits)
    ]
    for size in _AFFIX_BYTE_LENGTHS:
        for affix_type, affix in enumerate(
            [prefixes << (64 - 8 * size), suffixes >> (64 - 8 * size)]
        ):
            hash_rows.append(
                np.where(
                    lengths > size, _mix_hash(affix, 2 * size + affix_type), _NO_FEATURE
                )
            )
    return np.stack(hash_rows).view(np.int64)


class _CandidateSentences:
    """The sentences in a batch of texts that contain any of the sorted `features`.

    Attributes:
        texts, starts, ends: each sentence's text index and byte offsets into `words.content`.
        cue_sentences, cue_numbers: parallel index arrays of the distinct (sentence, feature) pairs.
    """

    def __init__(self, texts: pa.Array, features: np.ndarray):
        self.words = words = WordBatch(texts, ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        hashes = _hash_features(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        feature_indices = (
            pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1).to_numpy()
        )
        feature_indices = feature_indices.reshape(hashes.shape)
        matched_words = np.flatnonzero((feature_indices >= 0).any(axis=0)[word_ids])
        feature_indices = feature_indices[:, word_ids[matched_words]]

        boundaries = self._cuts(words)
        end_indices, sentence_indices = np.unique(
            np.searchsorted(boundaries, words.starts[matched_words], side="right"),
            return_inverse=True,
        )
        self.starts = words.starts[
            np.searchsorted(words.starts, boundaries[end_indices - 1])
        ]
        self.ends = boundaries[end_indices]
        self.texts = np.searchsorted(words.text_offsets, self.starts, side="right") - 1
        pairs = np.unique(
            (sentence_indices * len(features) + feature_indices)[feature_indices >= 0]
        )
        self.cue_sentences, self.cue_numbers = np.divmod(pairs, max(len(features), 1))

    @staticmethod
    def _cuts(words: WordBatch) -> np.ndarray:
        """Return sentence boundary offsets: newlines, text edges and terminators before whitespace."""
        is_terminator = np.frombuffer(
            words.content.translate(_SENTENCE_TERMINATORS), bool
        )
        is_whitespace = ~np.frombuffer(words.content.translate(NON_WHITESPACE), bool)
        is_boundary = np.append(
            np.frombuffer(words.content, np.uint8) == ord("\n"), True
        )
        is_boundary[1:-1] |= is_terminator[:-1] & is_whitespace[1:]
        is_boundary[words.text_offsets] = True
        return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR toxicity classifier over hashed word features.

    Attributes:
        cues, weights: sorted feature hashes and their weights.
        bias: baseline log-odds of a sentence with at least one feature. Other sentences score 0,
            so length alone cannot make a document toxic.
        leak: log-odds that a document is toxic when none of the features are present.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model so that later crawls can be scored consistently.

        The directory at `location` must not already contain a model.
        """
        save_metadata(spark, location, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ToxicityModel":
        """Load a model written by `save`, restoring its parameters exactly."""
        params = load_metadata(spark, location)
        features = np.array(params["cues"], np.int64)
        weights = np.array(params["weights"], float)
        return cls(features, weights, params["bias"], params["leak"])

    def judge(self, texts: pa.Array) -> list[tuple[float, list]]:
        """Return the toxicity score and toxic sentence spans for each text."""
        candidates = _CandidateSentences(texts, self.cues)
        feature_weights = self.weights[candidates.cue_numbers]
        logits = self.bias + np.bincount(
            candidates.cue_sentences, feature_weights, len(candidates.texts)
        )
        scores = -np.expm1(
            -_noisy_or_hazards(logits, candidates.texts, self.leak, len(texts))
        )
        sentence_probs = _sigmoid(logits)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, candidates.texts, sentence_probs)
        is_toxic = (
            sentence_probs
            >= np.where(scores >= THRESHOLD, np.minimum(max_probs, THRESHOLD), 2)[
                candidates.texts
            ]
        )
        text_indices = candidates.texts[is_toxic]
        starts = candidates.words.code_points(text_indices, candidates.starts[is_toxic])
        ends = candidates.words.code_points(text_indices, candidates.ends[is_toxic])
        results = [(score, []) for score in scores.tolist()]
        for text_index, *span in zip(
            text_indices, starts, ends, sentence_probs[is_toxic]
        ):
            results[text_index][1].append(tuple(span))
        return results


def _noisy_or_hazards(
    logits: np.ndarray, bag_indices: np.ndarray, leak: float, num_bags: int
) -> np.ndarray:
    """Return the negative log probability that each bag is non-toxic under the noisy-OR model."""
    return np.logaddexp(0, leak) + np.bincount(
        bag_indices, np.logaddexp(0, logits), num_bags
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's total and toxic document counts for each slice of labelled texts."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            words = WordBatch(batch["text"][batch_slice], ALPHANUMERIC)
            labels = batch["toxic"][batch_slice].to_numpy()
            word_to_text = np.repeat(np.arange(len(labels)), np.diff(words.bounds))
            encoded = words.values.dictionary_encode()
            for hashes in _hash_features(encoded.dictionary):
                features, inverse = np.unique(hashes, return_inverse=True)
                pairs = np.sort(
                    inverse[encoded.indices.to_numpy()] * len(labels) + word_to_text
                )
                feature_indices, text_indices = np.divmod(
                    pairs[np.diff(pairs, prepend=-1) > 0], len(labels)
                )
                toxic_counts = np.bincount(
                    feature_indices, labels[text_indices]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "feature": features,
                        "texts": np.bincount(feature_indices),
                        "toxic": toxic_counts,
                    }
                )


def _select_features(examples: DataFrame, num_docs: int, num_toxic: int) -> np.ndarray:
    """Return the sorted feature hashes that are significantly more frequent in toxic examples."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        terms = [
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        ]
        return terms[0] + terms[1]

    partial_counts = examples.mapInArrow(
        _count_features, "feature bigint, texts bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in ("texts", "toxic")]
    )
    doc_freq = col("texts")
    toxic_freq = col("toxic")
    alternative_ll = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, num_docs - doc_freq
    )
    selected_features = counts.filter(
        (col("feature") != _NO_FEATURE)
        & (
            toxic_freq * (num_docs - num_toxic)
            >= _MIN_LIFT * (doc_freq - toxic_freq) * num_toxic
        )
        & (
            2 * (alternative_ll - log_likelihood(lit(num_toxic), lit(num_docs)))
            >= _MIN_EVIDENCE
        )
    )
    return np.sort(selected_features.select("feature").toArrow()["feature"].to_numpy())


def _build_bags(examples: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect each example's label and per-sentence feature indices into an Arrow table."""

    def featurize_batch(texts: pa.Array) -> list:
        candidates = _CandidateSentences(texts, features)
        split_indices = np.searchsorted(
            candidates.texts[candidates.cue_sentences], np.arange(1, len(texts))
        )
        is_sentence_start = np.diff(candidates.cue_sentences, prepend=-1) > 0
        return list(
            zip(
                np.split(candidates.cue_numbers, split_indices),
                np.split(is_sentence_start, split_indices),
            )
        )

    bag_column = apply_text_udf(
        featurize_batch, "struct<cues: array<bigint>, opens_sentence: array<boolean>>"
    )
    bags = (
        with_struct_fields(examples, bag_column)
        .withColumn("text", xxhash64("text"))
        .toArrow()
    )
    return bags.sort_by([("text", "ascending"), ("toxic", "ascending")])


def _fit_model(
    bags: pa.Table, features: np.ndarray, l1_penalty: float
) -> ToxicityModel:
    """Fit non-negative weights with Adam, maximizing the L1-regularized log-likelihood."""
    labels = bags["toxic"].to_numpy().astype(bool)
    feature_indices = pc.list_flatten(bags["cues"]).to_numpy()
    is_sentence_start = pc.list_flatten(bags["opens_sentence"]).to_numpy()
    sentence_indices = np.cumsum(is_sentence_start) - 1
    bag_sizes = pc.list_value_length(bags["cues"]).to_numpy()
    bag_indices = np.repeat(np.arange(len(labels)), bag_sizes)[is_sentence_start]

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        logits = bias + np.bincount(
            sentence_indices, weights[feature_indices], len(bag_indices)
        )
        hazards = _noisy_or_hazards(logits, bag_indices, leak, len(labels))
        hazard_grad = np.where(labels, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        logit_grad = hazard_grad[bag_indices] * _sigmoid(logits)
        weight_grad = (
            np.bincount(feature_indices, logit_grad[sentence_indices], len(features))
            + l1_penalty
        )
        # A pseudocount of one non-toxic example keeps the leak low when labels do not constrain it.
        return np.append(
            weight_grad, [logit_grad.sum(), (hazard_grad.sum() + 1) * _sigmoid(leak)]
        )

    params = np.append(np.zeros(len(features)), [_START_BIAS, _START_BIAS])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1
        params -= _STEP_SIZE * first_moment / (1 - 0.9**step) / scale
        params[:-2] = np.maximum(params[:-2], 0)
    is_nonzero = params[:-2] > 0
    return ToxicityModel(
        features[is_nonzero], params[:-2][is_nonzero], *params[-2:].tolist()
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    l1_penalty: float = 0.3,
) -> ToxicityModel:
    """Train a model on the `text` of `documents` and on `labels` (`doc_id`, `toxic` as 0 or 1).

    Up to `max_examples` labelled documents are sampled by a hash of their id. Feature counting and
    extraction run in Spark over the full texts; only the selected features are collected to the
    driver for fitting. Null ids and labels are ignored, documents are deduplicated by id, and
    conflicting labels resolve to toxic. With no toxic examples, the model flags nothing as toxic.
    """
    spark = documents.sparkSession
    label = F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    valid_labels = labels.groupBy("doc_id").agg(label).dropna()
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_texts = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    repartitioned = labelled_texts.repartition(
        spark.sparkContext.defaultParallelism, "doc_id"
    )
    deduplicated = repartitioned.groupBy("doc_id", "toxic").agg(
        F.max(sanitize_text()).alias("text")
    )
    with staging_area(spark) as staging_dir:
        examples = materialize(
            deduplicated.select("text", "toxic"), join_path(staging_dir, "examples")
        )
        num_docs, num_toxic = examples.agg(
            count("*"), count_if(col("toxic") == 1)
        ).first()
        features = _select_features(examples, num_docs, num_toxic)
        return _fit_model(_build_bags(examples, features), features, l1_penalty)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity` (0 to 1) and `toxic_sentences` columns, computed from `text` only.

    For documents scoring at least `THRESHOLD`, `toxic_sentences` lists the sentences that also meet
    it, or the highest-scoring ones if none do. Each has a `start` and `end` in code points and a
    `score`. Null and empty texts score the model's leak probability. Existing columns with these
    two names are overwritten, and all other columns are preserved.
    """
    return with_struct_fields(documents, apply_text_udf(model.judge, _TOXICITY_SCHEMA))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows whose `text` scores below `THRESHOLD`, with all columns unchanged."""
    return documents.filter(
        apply_text_udf(model.judge, _TOXICITY_SCHEMA)["toxicity"] < THRESHOLD
    )
