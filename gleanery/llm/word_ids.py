"""Encode a corpus as token ids, using a vocabulary of any size.

Texts are processed in blocks of a few megabytes. Only a block's distinct words are counted and
joined with the vocabulary, so even the most frequent word produces one row per block. Ids are
assigned by descending frequency, which keeps them short and lets a count be derived from an id.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    broadcast,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
)

from gleanery.llm.frames import (
    load_metadata,
    number_rows_by_key,
    save_metadata,
    staging_area,
    materialize,
)
from gleanery.llm.packets import encode_varints, decode_varints
from gleanery.llm.texts import (
    NON_WHITESPACE,
    WordBatch,
    iter_batch_slices,
    sanitize_text,
)
from gleanery.sources.files import join_path

# Reserved ids for out-of-vocabulary words and the end-of-text token.
UNKNOWN, END = 0, 1

_VOCABULARY_DIR = "vocabulary"
_BLOCK_BYTES = 8 * 2**20
_TEXT_METADATA_SCHEMA = """numbers array<bigint>, doc_ids array<bigint>, training array<boolean>,
    sizes array<bigint>"""
_BLOCK_SCHEMA = f"{_TEXT_METADATA_SCHEMA}, tokens binary"


@dataclass(frozen=True)
class TokenFrequencies:
    """Run-length encoded training counts: the next `types[i]` ids each occur `counts[i]` times.

    N tokens have fewer than sqrt(2N) distinct counts, so this is small for any corpus.
    """

    counts: np.ndarray
    types: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return int(self.counts @ self.types)

    @property
    def distinct(self) -> int:
        """The number of distinct training tokens."""
        return int(self.types[self.counts > 0].sum())

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each id."""
        return self.counts[np.searchsorted(np.cumsum(self.types), ids, side="right")]


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table from `word` to `id`, with the frequency of each id."""

    words: DataFrame
    frequencies: TokenFrequencies

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load the vocabulary that `encode_corpus` saved under `path`."""
        folder = join_path(path, _VOCABULARY_DIR)
        metadata = {
            name: np.array(values)
            for name, values in load_metadata(spark, folder).items()
        }
        return cls(spark.read.parquet(folder), TokenFrequencies(**metadata))


class Block:
    """One row of `EncodedCorpus.blocks`: the `tokens` of several texts, with per-text metadata."""

    def __init__(self, row: pa.RecordBatch):
        self.tokens = decode_varints(row["tokens"])
        self.doc_ids = row["doc_ids"][0].values
        self.numbers, self.training, self.sizes = (
            np.asarray(row[name][0].values) for name in ("numbers", "training", "sizes")
        )
        self.starts = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Block"]:
        """Iterate lazily over the blocks in a partition."""
        return (cls(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))

    def grams(self, order: int, training_only: bool = False) -> np.ndarray:
        """Return the n-gram ending at each token, left-padding each text with `END`."""
        columns = [self.tokens]
        while len(columns) < order:
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][self.starts] = END
        ngrams = np.column_stack(columns)
        return (
            ngrams.compress(np.repeat(self.training, self.sizes), 0)
            if training_only
            else ngrams
        )


@dataclass(frozen=True)
class EncodedCorpus:
    """Stored blocks of encoded texts. Each text has a unique `number`, regardless of `doc_id`."""

    blocks: DataFrame
    vocabulary: Vocabulary

    def unigram_scores(self) -> DataFrame:
        """Return each text's `number`, `doc_id`, `training`, `n_tokens`, `n_known` and `base_score`.

        `base_score` is the text's log10 probability under a unigram model with add-one smoothing.
        """
        frequencies = self.vocabulary.frequencies
        denominator = frequencies.tokens + frequencies.distinct + 1

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in Block.each(batches):
                counts = frequencies.of(block.tokens)
                yield pa.record_batch(
                    {
                        "number": block.numbers,
                        "doc_id": block.doc_ids,
                        "training": block.training,
                        "n_tokens": block.sizes,
                        "n_known": np.add.reduceat(counts > 0, block.starts),
                        "base_score": np.add.reduceat(
                            np.log10((counts + 1) / denominator), block.starts
                        ),
                    }
                )

        schema = """number bigint, doc_id bigint, training boolean, n_tokens bigint, n_known bigint,
            base_score double"""
        return self.blocks.mapInArrow(score_partition, schema)


def _encode_local_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block: tokens are 1-based indices into `words`, and 0 ends a text."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], _BLOCK_BYTES):
            texts = batch[batch_slice]
            words = WordBatch(texts["text"], NON_WHITESPACE)
            encoded = words.values.dictionary_encode()
            sizes = np.diff(words.bounds)
            indices = encoded.indices.to_numpy()
            training_indices = indices[np.repeat(np.asarray(texts["training"]), sizes)]
            list_columns = {
                "numbers": texts["number"],
                "doc_ids": texts["doc_id"],
                "training": texts["training"],
                "sizes": sizes + 1,
                "words": encoded.dictionary.cast("binary"),
                "counts": np.bincount(
                    training_indices, minlength=len(encoded.dictionary)
                ),
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(v)], v)
                for name, v in list_columns.items()
            }
            tokens = np.insert(indices + 1, words.bounds[1:], 0)
            yield pa.record_batch({**row, "tokens": encode_varints(tokens)})


def _remap_to_global_ids(block: pa.Table, known: pa.Table) -> pa.Table:
    local_ids = decode_varints(block["tokens"])
    global_ids = np.full(local_ids.max() + 1, UNKNOWN)
    global_ids[0], global_ids[known["slot"].to_numpy() + 1] = (
        END,
        known["id"].to_numpy(),
    )
    return block.drop(["block", "tokens"]).append_column(
        "tokens", encode_varints(global_ids[local_ids])
    )


def _build_vocabulary(blocks: DataFrame, staging_dir: str, path: str) -> Vocabulary:
    partial_counts = blocks.select(inline(arrays_zip("words", "counts"))).toDF(
        "word", "count"
    )
    totals = (
        partial_counts.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    word_counts = materialize(totals, join_path(staging_dir, "counts"))
    (num_training_texts,) = blocks.agg(
        F.sum(size(array_remove("training", False)))
    ).first()
    histogram = word_counts.groupBy("count").agg(count("*").alias("types")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    frequencies = TokenFrequencies(
        np.append([0, num_training_texts or 0], histogram["count"]),
        np.append([1, 1], histogram["types"]),
    )
    id_offsets = pa.table(
        {"count": histogram["count"], "first": np.cumsum(frequencies.types)[1:-1]}
    )
    words = number_rows_by_key(word_counts, "count", ["word"], "number").join(
        broadcast(blocks.sparkSession.createDataFrame(id_offsets)), "count"
    )
    word_ids = words.select("word", (col("first") + col("number")).alias("id"))
    vocabulary = Vocabulary(materialize(word_ids, path), frequencies)
    save_metadata(blocks.sparkSession, path, **vars(frequencies))
    return vocabulary


def encode_corpus(
    documents: DataFrame,
    path: str,
    is_training: Column | bool = True,
    vocabulary: Vocabulary | None = None,
) -> EncodedCorpus:
    """Encode each row's full `text` as token ids and write it with its `doc_id` to a new path.

    Texts are split on ASCII whitespace, have A-Z lowercased, and are terminated with `END`. Null
    text is treated as empty. If no `vocabulary` is given, one is built from the rows where
    `is_training` is true. Duplicate rows and rows with a null id are encoded like any other. Other
    columns are ignored.
    """
    texts = documents.select(
        monotonically_increasing_id().alias("number"),
        col("doc_id").cast("bigint"),
        lit(is_training).eqNullSafe(True).alias("training"),
        sanitize_text().alias("text"),
    )
    schema = f"{_TEXT_METADATA_SCHEMA}, words array<binary>, counts array<bigint>, tokens binary"
    local_blocks = texts.mapInArrow(_encode_local_blocks, schema).withColumn(
        "block", col("numbers")[0]
    )
    with staging_area(documents.sparkSession) as staging_dir:
        blocks = materialize(local_blocks, join_path(staging_dir, "blocks"))
        if vocabulary is None:
            vocabulary = _build_vocabulary(
                blocks, staging_dir, join_path(path, _VOCABULARY_DIR)
            )
        block_words = blocks.select("block", posexplode("words")).toDF(
            "block", "slot", "word"
        )
        # Materialize the join so its shuffle data is freed before the tokens are shuffled.
        matched_ids = block_words.join(vocabulary.words, "word").drop("word")
        ids_by_block = materialize(matched_ids, join_path(staging_dir, "ids")).groupBy(
            "block"
        )
        encoded = blocks.drop("words", "counts").groupBy("block").cogroup(ids_by_block)
        encoded = encoded.applyInArrow(_remap_to_global_ids, _BLOCK_SCHEMA)
        return EncodedCorpus(
            materialize(encoded, join_path(path, "blocks")), vocabulary
        )
