"""Bin-pack documents into training sequences, splitting only those longer than a sequence.

At most two chunks longer than a third of the capacity fit in a sequence. These are paired
greedily: the longest chunk is matched with the longest one that still fits. Smaller chunks are
then placed, longest first, into the smallest gap that fits (best-fit decreasing).

Chunks of equal length are interchangeable, so the plan is computed from a histogram of lengths. It
covers the whole corpus, but its size depends only on the capacity. Spark then numbers the chunks
of each length and joins each chunk to its slot.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from gleanery.llm.frames import (
    number_rows_by_key,
    unique_column_name,
    with_struct_fields,
)
from gleanery.llm.texts import apply_text_udf
from gleanery.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from gleanery.workspace import materialize_as_parquet

MAX_SEQUENCE_LENGTH = 2048


class SlotAllocation(NamedTuple):
    """The placement of `count` chunks of one length, starting at chunk number `first_piece`.

    The chunks fill consecutive sequences, `per_sequence` in each, contiguously from `offset`.
    """

    length: int
    first_piece: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


class _PackingPlan:
    """Tracks slot allocations. Consecutive sequences with the same layout are handled as a run."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.slots: list[SlotAllocation] = []
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._sequences = 0
        self._gaps: list[int] = []
        self._runs: dict[int, list[range]] = defaultdict(list)

    def _open(self, count: int) -> range:
        self._sequences += count
        return range(self._sequences - count, self._sequences)

    def _offer(self, run: range, gap: int) -> None:
        if run and gap:
            if not self._runs[gap]:
                insort(self._gaps, gap)
            self._runs[gap].append(run)

    def _put(
        self, length: int, count: int, run: range, per_sequence: int, offset: int
    ) -> None:
        first_chunk = self._histogram[length] - self._left[length]
        self.slots.append(
            SlotAllocation(length, first_chunk, count, run.start, per_sequence, offset)
        )
        self._left[length] -= count

    def match(self, lengths: list[int]) -> None:
        """Open a sequence for each greedy pair or unpaired chunk. `lengths` must be descending."""
        for i, length in enumerate(lengths):
            first_fitting = bisect_left(
                lengths, length - self._capacity, key=lambda x: -x
            )
            for other_length in lengths[max(i, first_fitting) :]:
                num_pairs = min(self._left[length], self._left[other_length]) // (
                    1 + (other_length == length)
                )
                if num_pairs:
                    run = self._open(num_pairs)
                    self._put(length, num_pairs, run, 1, 0)
                    self._put(other_length, num_pairs, run, 1, length)
                    self._offer(run, self._capacity - length - other_length)
                if not self._left[length]:
                    break
            if unpaired_run := self._open(self._left[length]):
                self._put(length, len(unpaired_run), unpaired_run, 1, 0)
                self._offer(unpaired_run, self._capacity - length)

    def fit(self, length: int) -> None:
        """Place each chunk of this length in the smallest gap that fits, or in a new sequence."""
        while remaining := self._left[length]:
            if not self._gaps or self._gaps[-1] < length:
                self._offer(
                    self._open(-(-remaining // (self._capacity // length))),
                    self._capacity,
                )
            gap = self._gaps[bisect_left(self._gaps, length)]
            run = self._runs[gap].pop()
            if not self._runs[gap]:
                self._gaps.remove(gap)
            # Placing a chunk only shrinks the gap, so it stays the best fit until no more fit.
            per_sequence = gap // length
            count = min(remaining, per_sequence * len(run))
            self._put(length, count, run, per_sequence, self._capacity - gap)
            num_full, remainder = divmod(count, per_sequence)
            self._offer(run[:num_full], gap - per_sequence * length)
            self._offer(run[num_full:][: bool(remainder)], gap - remainder * length)
            self._offer(run[num_full:][bool(remainder) :], gap)


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots for all chunks from a histogram of chunk lengths."""
    plan = _PackingPlan(histogram, capacity)
    lengths_desc = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths_desc if 3 * length > capacity]
    plan.match(large_lengths)
    for length in lengths_desc[len(large_lengths) :]:
        plan.fit(length)
    return plan.slots


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split into chunks of at most `capacity`.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length`, and `ids` as little-endian unsigned 32-bit integers. Only a document's first chunk may
    be shorter than `capacity`. A null text is treated as empty and yields one chunk containing only
    `end_id`. Other columns are ignored.
    """

    def chunk_text(text: str) -> list[tuple]:
        ids = np.append(tokenizer.encode(text), np.array(end_id, TOKEN_ID_DTYPE))
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        spans = enumerate(zip([0, *ends], ends))
        return [
            (i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in spans
        ]

    return_type = (
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    chunks = apply_text_udf(
        lambda texts: [*map(chunk_text, texts.to_pylist())], return_type
    )
    return documents.select("doc_id", chunks.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a 0-based `sequence_id` and an `offset` within it, based on its `length`.

    A sequence's chunks are contiguous from offset 0. Duplicate rows and rows containing nulls each
    get their own slot, but a length that is null or outside 1 to `capacity` raises `ValueError`.
    Existing `sequence_id` and `offset` columns are overwritten; all other columns are preserved.
    """
    spark = chunks.sparkSession
    length = col("length")
    valid_length = when(length.between(1, capacity), length.cast("bigint"))
    staged = materialize_as_parquet(
        chunks.select(valid_length.alias("length"), struct("*").alias("row"))
    )
    histogram = dict(staged.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # The plan has at most a few entries per length and per gap, regardless of corpus size.
    allocations = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    slots = spark.createDataFrame(pa.table([*allocations.T], SlotAllocation._fields))
    index = col("number") - col("first_piece")
    per_sequence = col("per_sequence")
    placement = struct(
        (col("first_sequence") + call_function("div", index, per_sequence)).alias(
            "sequence_id"
        ),
        (col("offset") + index % per_sequence * length).alias("offset"),
    )
    placement_col = unique_column_name(chunks, "place")
    assigned = (
        number_rows_by_key(staged, "length", ["row"], "number")
        .join(broadcast(slots), "length")
        .filter((index >= 0) & (index < col("count")))
        .select("row.*", placement.alias(placement_col))
    )
    return with_struct_fields(assigned, col(placement_col)).drop(placement_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its chunks' `doc_ids` and `lengths`.

    The lengths mark the attention mask boundaries for training. Sequences are not padded.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
