"""An n-gram language model with Katz backoff, with distributed training and scoring.

    P(word | context) = discounted count / context total             if the n-gram was seen,
                        weight(context) * P(word | shorter context)  otherwise.

Each backoff weight is the context's leftover probability mass, divided by the lower-order
probability of the words not seen after it, so every context's probabilities sum to exactly one.
No n-gram is pruned.

Each order is stored as a table of bounded-size shards. A token is routed to the shard of its
highest-order n-gram. On a miss, the backoff weight is applied and the lookup continues at the next
lower order. Unigrams need no table, because their counts can be derived from their ids. Only
counts of counts and a few skewed contexts per shard are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from gleanery.llm.frames import load_metadata, save_metadata, staging_area, materialize
from gleanery.llm.ngrams import (
    MAX_DISCOUNTED_COUNT,
    Discounts,
    NgramPartitioner,
    SortedNgramIndex,
    sum_counts_by_key,
    hash_contexts,
    find_group_starts,
    compute_backoff_mass,
)
from gleanery.llm.packets import PACKET_SCHEMA, decode_packets, encode_packets
from gleanery.llm.texts import iter_batch_slices
from gleanery.llm.word_ids import Block, EncodedCorpus, TokenFrequencies, Vocabulary
from gleanery.operators.joins import measured_lookup
from gleanery.session import get_shuffle_partitions
from gleanery.sources.files import join_path
from gleanery.workspace import new_scratch_dir, materialize_as_parquet

SHARD_TOKENS = 2_000_000

# A context is salted across shards if it would fill more than 1 / _PARTS of a shard.
_PARTS = 8
_SMALL_COUNTS = MAX_DISCOUNTED_COUNT + 2
_TABLE_SCHEMA = f"{PACKET_SCHEMA}, totals array<bigint>, weights array<double>"
# Partial scores from the shards are aggregated in runs of this many consecutive texts.
_TEXTS_PER_RUN = 1024
_PARTIAL_SCORES_SCHEMA = "run bigint, numbers array<bigint>, scores array<double>"


def _to_single_list_array(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _pack_partial_scores(text_ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """Pack partial scores into one row per run of consecutive texts."""
    run_ids = text_ids // _TEXTS_PER_RUN
    offsets = np.append(find_group_starts(run_ids[:, None]), len(run_ids))
    lists = [pa.ListArray.from_arrays(offsets, values) for values in (text_ids, scores)]
    return pa.record_batch(
        [run_ids[offsets[:-1]], *lists], ["run", "numbers", "scores"]
    )


def _sum_partial_scores(run: pa.Table) -> pa.Table:
    text_ids, inverse = np.unique(pc.list_flatten(run["numbers"]), return_inverse=True)
    scores = np.bincount(inverse, pc.list_flatten(run["scores"]).to_numpy())
    return pa.table({"number": text_ids, "score": scores})


def _table_path(model_dir: str, order: int) -> str:
    return join_path(model_dir, f"order={order}")


def _compute_normalisation(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each context's denominator and backoff weight from its `_context_sums`."""
    totals, backoff_mass = compute_backoff_mass(sums[:, 0].astype(np.int64), sums[:, 1])
    return totals, backoff_mass / np.maximum(1 - sums[:, 2], np.finfo(float).eps)


class Unigrams:
    """The final backoff level. Leftover mass is split evenly over `distinct + 1` unseen words."""

    def __init__(self, frequencies: TokenFrequencies):
        self.frequencies = frequencies
        counts = frequencies.counts
        types = frequencies.types
        counts_of_counts = np.bincount(
            np.minimum(counts, _SMALL_COUNTS), types, _SMALL_COUNTS
        )
        self._discounts = Discounts.good_turing(counts_of_counts[:_SMALL_COUNTS])
        self._total, backoff_mass = compute_backoff_mass(
            frequencies.tokens, self._discounts.freed(counts) @ types
        )
        self._unseen = backoff_mass / (frequencies.distinct + 1)

    def probabilities(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each word."""
        counts = self.frequencies.of(word_ids)
        return np.where(
            counts > 0, self._discounts.kept(counts) / self._total, self._unseen
        )


@dataclass(frozen=True)
class Level:
    """Metadata that tasks need for the n-gram table of one `order` (2 or higher).

    Each table row is a shard: a packet of sorted n-grams with their counts, plus the `totals` and
    backoff `weights` of their contexts. A salted context's n-grams are split across shards, some of
    which may hold none of them. `spread` therefore lists the salted contexts in sorted order, and
    `spread_sums` holds their global sums.
    """

    order: int
    sharding: NgramPartitioner
    discounts: Discounts
    unigrams: Unigrams
    shorter: "Level | None"
    spread: np.ndarray | None = None
    spread_sums: np.ndarray | None = None

    def _index(self, ngrams: np.ndarray) -> SortedNgramIndex:
        return SortedNgramIndex(ngrams, int(self.unigrams.frequencies.types.sum()))

    def _finder(
        self, shard: pa.Table
    ) -> Callable[[np.ndarray], tuple[np.ndarray, ...]]:
        """Build a lookup function for n-gram counts, context totals and backoff weights."""
        rows = decode_packets(shard, self.order + 1)
        index = self._index(rows[:, :-1])
        counts = np.append(rows[:, -1], 0)
        salted_weights = np.append(_compute_normalisation(self.spread_sums)[1], 1)
        totals, weights = (
            np.append(shard[name].combine_chunks().flatten(), 1)
            for name in ("totals", "weights")
        )

        def lookup(ngrams: np.ndarray) -> tuple[np.ndarray, ...]:
            context_idx, ngram_idx = index.find(ngrams)
            weight = weights[context_idx]
            missing = context_idx < 0
            weight[missing] = salted_weights[
                self._index(self.spread).find(ngrams[missing, :-1])[1]
            ]
            return counts[ngram_idx], totals[context_idx], weight

        return lookup

    def annotate(
        self, shard: pa.Table, packets: pa.Table, sharding: NgramPartitioner
    ) -> pa.Table:
        """Add suffix counts and totals to next-order n-gram counts and route them by `sharding`."""
        rows = sum_counts_by_key(decode_packets(packets, self.order + 2))
        counts, totals, _ = self._finder(shard)(rows[:, 1:-1])
        annotated = np.column_stack([rows[:, :-1], counts, totals, rows[:, -1]])
        return pa.table(encode_packets(annotated, sharding.of(rows[:, :-1])))

    def answer(self, shard: pa.Table, requests: pa.Table) -> pa.Table:
        """Return this level's partial score per text, plus packets of the tokens that back off."""
        lookup, results = self._finder(shard), []
        for batch_slice in iter_batch_slices(requests["packed"]):
            rows = decode_packets(requests[batch_slice], self.order + 1)
            counts, totals, weights = lookup(rows[:, 1:])
            factors = np.where(
                counts > 0, self.discounts.kept(counts) / totals, weights
            )
            misses = np.delete(rows[counts == 0], 1, axis=1)
            if self.shorter:
                misses = misses[np.argsort(misses[:, 0])]
                results.append(
                    encode_packets(misses, self.shorter.sharding.of(misses[:, 1:]))
                )
            else:
                factors[counts == 0] *= self.unigrams.probabilities(misses[:, 1])
            starts = find_group_starts(rows[:, :1])
            scores = np.add.reduceat(np.log10(factors), starts)
            results.append(_pack_partial_scores(rows[starts, 0], scores))
        return pa.concat_tables(map(pa.table, results), promote_options="default")

    def _context_sums(
        self, shard: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a shard's n-grams with counts, its contexts, and the sums per context.

        The sums are the total count, the total discount and the lower-order probability mass.
        """
        rows = decode_packets(shard, self.order + (3 if self.shorter else 1))
        ngrams = rows[:, : self.order]
        counts = rows[:, -1]
        if self.shorter:
            lower_order_probs = self.shorter.discounts.kept(rows[:, -3]) / rows[:, -2]
        else:
            lower_order_probs = self.unigrams.probabilities(ngrams[:, -1])
        starts = find_group_starts(ngrams[:, :-1])
        terms = np.column_stack(
            [counts, self.discounts.freed(counts), lower_order_probs]
        )
        return (
            np.column_stack([ngrams, counts]),
            ngrams[starts, :-1],
            np.add.reduceat(terms, starts),
        )

    def with_spread(self, contexts: list, sums: list) -> "Level":
        """Return a copy of this level with its salted contexts and their global sums set."""
        rows = np.array(contexts, np.int64).reshape(-1, self.order - 1)
        return replace(
            self, spread=rows, spread_sums=np.array(sums, float).reshape(-1, 3)
        )

    def partial_sums(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each shard's partial sums for the salted contexts."""
        for _, contexts, sums in map(self._context_sums, _iter_rows(batches)):
            is_salted = self.sharding.spread(hash_contexts(contexts)) > 1
            salted_contexts = pa.array(
                contexts[is_salted].tolist(), pa.list_(pa.int64())
            )
            names = ["context", "total", "freed", "shorter"]
            yield pa.record_batch([salted_contexts, *sums[is_salted].T], names)

    def normalise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert per-shard counts into table rows with context totals and backoff weights."""
        for shard in _iter_rows(batches):
            rows, contexts, sums = self._context_sums(shard)
            _, salted_idx = self._index(self.spread).find(contexts)
            sums[salted_idx >= 0] = self.spread_sums[salted_idx[salted_idx >= 0]]
            totals, weights = _compute_normalisation(sums)
            packet = encode_packets(rows, np.full(len(rows), shard["shard"][0].as_py()))
            packet = packet.append_column("totals", _to_single_list_array(totals))
            yield packet.append_column("weights", _to_single_list_array(weights))


def _plan_sharding(
    corpus: EncodedCorpus, order: int, num_shards: int
) -> NgramPartitioner:
    """Build a partitioner that salts skewed contexts. There are at most `_PARTS` per shard."""

    def count_frequent_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            contexts = block.grams(order, training_only=True)[:, :-1]
            keys, counts = np.unique(hash_contexts(contexts), return_counts=True)
            is_frequent = counts > max(len(contexts) / (2 * _PARTS * num_shards), 1)
            yield pa.record_batch(
                {"key": keys[is_frequent], "count": counts[is_frequent]}
            )

    skew_threshold = max(
        corpus.vocabulary.frequencies.tokens / (_PARTS * num_shards), 1
    )
    by_key = corpus.blocks.mapInArrow(
        count_frequent_contexts, "key bigint, count bigint"
    ).groupBy("key")
    salt_factors = by_key.agg(ceil(F.sum("count") / skew_threshold).alias("spread"))
    skewed = salt_factors.filter("spread > 1").toArrow()
    return NgramPartitioner(
        num_shards, skewed["key"].to_numpy(), skewed["spread"].to_numpy()
    )


@dataclass(frozen=True)
class KatzModel:
    """A trained model: the highest-order level and the stored tables for orders 2 and up."""

    top: Level
    tables: dict[int, DataFrame]

    @classmethod
    def load(
        cls, spark: SparkSession, vocabulary: Vocabulary, order: int, model_dir: str
    ) -> "KatzModel":
        """Load a model saved by `train_katz`, at its trained order or a lower one."""
        level = None
        tables = {}
        unigrams = Unigrams(vocabulary.frequencies)
        for n in range(2, order + 1):
            path = _table_path(model_dir, n)
            metadata, tables[n] = load_metadata(spark, path), spark.read.parquet(path)
            skewed_keys, salt_factors = (
                np.array(metadata[name], int) for name in ("crowded", "spreads")
            )
            sharding = NgramPartitioner(metadata["shards"], skewed_keys, salt_factors)
            level = Level(
                n, sharding, Discounts(np.array(metadata["taken"])), unigrams, level
            )
            level = level.with_spread(metadata["contexts"], metadata["sums"])
        return cls(level, tables)

    def at_shards(
        self, level: Level, packets: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        """Cogroup each shard with its packets and apply `func(shard, packets)`.

        Hot shards are replicated and their packets split across the replicas to reduce skew.
        """
        replica_counts = packets.groupBy("shard").agg(
            ceil(F.sum("size") / SHARD_TOKENS).alias("copies")
        )
        hot_shards = materialize_as_parquet(replica_counts.filter("copies > 2"))
        num_replicas = coalesce("copies", lit(1))
        all_replicas = explode(sequence(lit(0), num_replicas - 1))
        assigned_replica = pmod(xxhash64(spark_partition_id(), "packed"), num_replicas)
        # Assign shards round-robin. Hashing would give some tasks several shards and others none.
        num_tasks = max(
            get_shuffle_partitions(packets.sparkSession), level.sharding.shards
        )
        task_id = pmod(
            col("shard") + pmod(F.hash("copy"), lit(num_tasks)), lit(num_tasks)
        )
        shard_groups, packet_groups = (
            measured_lookup(df, hot_shards, ["shard"])
            .select(*df.columns, replica.alias("copy"))
            .withColumn("task", task_id)
            .repartitionById(num_tasks, "task")
            .groupBy("task", "shard", "copy")
            for df, replica in (
                (self.tables[level.order], all_replicas),
                (packets, assigned_replica),
            )
        )
        return shard_groups.cogroup(packet_groups).applyInArrow(
            lambda left, right: func(left, right), schema
        )

    def _sums(self, level: Level, requests: DataFrame) -> DataFrame:
        if not level.shorter:
            return self.at_shards(level, requests, level.answer, _PARTIAL_SCORES_SCHEMA)
        results = self.at_shards(
            level, requests, level.answer, f"{PACKET_SCHEMA}, {_PARTIAL_SCORES_SCHEMA}"
        )
        results = materialize(
            results, new_scratch_dir(requests.sparkSession, "backoff")
        )
        backoff_requests = results.select("shard", "size", "packed").dropna()
        partial_scores = results.select("run", "numbers", "scores").dropna()
        return partial_scores.union(self._sums(level.shorter, backoff_requests))

    def score(self, corpus: EncodedCorpus) -> DataFrame:
        """Return `EncodedCorpus.unigram_scores` plus `score`, each text's finite log10 probability.

        The corpus must be encoded with the vocabulary that the model was trained with.
        """
        top = self.top

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in Block.each(batches):
                ngrams = block.grams(top.order)
                rows = np.column_stack([np.repeat(block.numbers, block.sizes), ngrams])
                yield encode_packets(rows, top.sharding.of(ngrams))

        partial_scores = self._sums(
            top, corpus.blocks.mapInArrow(build_requests, PACKET_SCHEMA)
        )
        scores = partial_scores.groupBy("run").applyInArrow(
            _sum_partial_scores, "number bigint, score double"
        )
        return corpus.unigram_scores().join(scores, "number").drop("number")


def _count_ngrams(
    corpus: EncodedCorpus, sharding: NgramPartitioner, backoff_model: KatzModel | None
) -> DataFrame:
    """Count the next order's n-grams, returning one packet and its counts of counts per shard."""
    order = backoff_model.top.order + 1 if backoff_model else 2

    def count_per_block(
        batches: Iterator[pa.RecordBatch], partitioner: NgramPartitioner
    ) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            rows = sum_counts_by_key(
                np.insert(block.grams(order, training_only=True), order, 1, axis=1)
            )
            yield encode_packets(
                rows, partitioner.of(rows[:, 1:-1] if order > 2 else rows[:, :-1])
            )

    def merge_shard_counts(packets: pa.Table) -> pa.Table:
        rows = sum_counts_by_key(
            decode_packets(packets, order + (3 if order > 2 else 1))
        )
        counts_of_counts = np.bincount(
            np.minimum(rows[:, -1], _SMALL_COUNTS), minlength=_SMALL_COUNTS
        )
        packet = encode_packets(rows, np.full(len(rows), packets["shard"][0].as_py()))
        return pa.table(
            packet.append_column("types", _to_single_list_array(counts_of_counts))
        )

    partitioner = backoff_model.top.sharding if backoff_model else sharding
    packets = corpus.blocks.mapInArrow(
        partial(count_per_block, partitioner=partitioner), PACKET_SCHEMA
    )
    if backoff_model:
        annotate = partial(backoff_model.top.annotate, sharding=sharding)
        packets = backoff_model.at_shards(
            backoff_model.top, packets, annotate, PACKET_SCHEMA
        )
    by_shard = packets.repartitionById(sharding.shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        merge_shard_counts, f"{PACKET_SCHEMA}, types array<bigint>"
    )


def train_katz(
    corpus: EncodedCorpus, order: int, model_dir: str, shard_tokens: int = SHARD_TOKENS
) -> KatzModel:
    """Train on all training texts in the corpus and write one table per order under `model_dir`.

    Texts are not deduplicated. If there are no training texts, every text scores 0.
    """
    if order < 2:
        raise ValueError("a model that backs off has an order of at least 2")
    spark = corpus.blocks.sparkSession
    frequencies = corpus.vocabulary.frequencies
    backoff_model = (
        train_katz(corpus, order - 1, model_dir, shard_tokens) if order > 2 else None
    )
    num_shards = math.ceil(frequencies.tokens / shard_tokens)
    sharding = _plan_sharding(
        corpus, order, max(num_shards, spark.sparkContext.defaultParallelism)
    )
    with staging_area(spark) as staging_dir:
        counts = materialize(
            _count_ngrams(corpus, sharding, backoff_model),
            join_path(staging_dir, "counts"),
        )
        counts_of_counts = counts.agg(
            *[F.sum(col("types")[r]) for r in range(_SMALL_COUNTS)]
        ).first()
        discounts = Discounts.good_turing(
            np.array([count or 0 for count in counts_of_counts])
        )
        level = Level(
            order,
            sharding,
            discounts,
            Unigrams(frequencies),
            backoff_model and backoff_model.top,
        )

        schema = "context array<bigint>, total double, freed double, shorter double"
        global_sums = (
            counts.mapInArrow(level.partial_sums, schema).groupBy("context").sum()
        )
        rows = sorted(global_sums.collect())
        salted_stats = {
            "contexts": [row[0] for row in rows],
            "sums": [row[1:] for row in rows],
        }
        level = level.with_spread(**salted_stats)
        table = counts.mapInArrow(level.normalise, _TABLE_SCHEMA)
        tables = {order: materialize(table, _table_path(model_dir, order))}
    metadata = vars(sharding) | vars(discounts) | salted_stats
    save_metadata(spark, _table_path(model_dir, order), **metadata)
    return KatzModel(
        level, {**backoff_model.tables, **tables} if backoff_model else tables
    )
