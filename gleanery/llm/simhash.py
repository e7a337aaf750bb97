"""Near-duplicate document detection with SimHash (Charikar, 2002).

Each text is hashed to a 64-bit fingerprint without a shuffle. Fingerprints are deduplicated, linked
to their neighbours using vantage-point trees, and grouped into connected components.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from gleanery.llm.texts import apply_text_udf
from gleanery.llm.vantage import SHARD_ROWS, find_spanning_edges
from gleanery.operators.components import connected_components
from gleanery.operators.joins import BatchKeys, salted_lookup
from gleanery.workspace import materialize_as_parquet

SHINGLE_WORDS, MAX_DISTANCE = 4, 4

_SEED = 42
_HASH_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A text shorter than
    `shingle_words` is treated as a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(*[words[start:] for start in range(min(shingle_words, len(words)))])
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _fingerprint_column(shingle_words: int) -> Column:
    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [
            simhash(text, shingle_words)
            for text in texts.cast("large_binary").to_pylist()
        ]

    return apply_text_udf(fingerprint_batch, "bigint").alias("fingerprint")


def _with_component_min(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, shard_rows: int
) -> DataFrame:
    """Add a `first` column with the minimum `sort_key` in each row's connected component."""
    nodes = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = materialize_as_parquet(find_spanning_edges(nodes, max_distance, shard_rows))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected_nodes = materialize_as_parquet(components.join(nodes, "fingerprint"))
    min_by_component = connected_nodes.groupBy("component").agg(
        F.min("first").alias("reached")
    )
    nodes_with_min = salted_lookup(
        connected_nodes.drop("first"), min_by_component, ["component"], "inner"
    )
    min_by_fingerprint = nodes.join(nodes_with_min, "fingerprint", "left").select(
        "fingerprint", coalesce("reached", "first").alias("first")
    )
    return salted_lookup(fingerprints, min_by_fingerprint, ["fingerprint"], "left")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Cluster documents by `text`, returning `doc_id`, `fingerprint` and `component_id` per row.

    Fingerprints within a Hamming distance of `max_distance` are connected, and `component_id` is
    the smallest `doc_id` in the connected component. Null and blank texts have fingerprint zero,
    which is matched like any other. Rows with a null id still form edges but never supply the
    component id. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints = materialize_as_parquet(
        documents.select("doc_id", _fingerprint_column(shingle_words))
    )
    clustered = _with_component_min(
        fingerprints, col("doc_id"), max_distance, shard_rows
    )
    return clustered.withColumnRenamed("first", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the
    text. Texts are shuffled only if the set of ids to drop is too large to broadcast.
    """
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("hash"),
    ).alias("identity")
    fingerprints = materialize_as_parquet(
        documents.select(row_key, _fingerprint_column(shingle_words))
    )
    clustered = _with_component_min(
        fingerprints, col("identity"), max_distance, shard_rows
    )
    grouped_by_key = clustered.groupBy(
        "identity", (col("identity") == col("first")).alias("stays")
    )
    duplicate_keys = materialize_as_parquet(
        grouped_by_key.count().filter("NOT stays OR count > 1")
    )

    keyed_rows = documents.select(row_key, struct("*").alias("row"))
    deduplicated = BatchKeys(duplicate_keys, ["identity"]).unmatched(keyed_rows)
    if not (tied_keys := duplicate_keys.filter("stays")).isEmpty():
        representatives = (
            BatchKeys(tied_keys, ["identity"])
            .matched(keyed_rows)
            .dropDuplicates(["identity"])
        )
        deduplicated = deduplicated.unionByName(representatives)
    return deduplicated.select("row.*")
