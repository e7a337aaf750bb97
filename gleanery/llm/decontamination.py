"""Detect and remove benchmark contamination in training documents using a suffix automaton.

Benchmark items and documents are tokenised into alphanumeric words, with A-Z lower-cased. Each
document's words are streamed through an automaton built from all items, which tracks the longest
match ending at each word. The automaton is broadcast to avoid shuffling the documents. A benchmark
too large for one automaton is sharded. Every shard but the last materialises only its hits, and
the scan of the last shard merges them with its own.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from gleanery.llm.automaton import ROOT, SuffixAutomaton
from gleanery.llm.frames import unique_column_name, with_struct_fields
from gleanery.llm.texts import ALPHANUMERIC, WordBatch, apply_text_udf, sanitize_text
from gleanery.operators.joins import measured_lookup
from gleanery.workspace import materialize_as_parquet

# Placeholder for a removed span. It counts as a word, so no new match can form across the gap.
OMISSION = "[…]"
# Bytes of benchmark text per automaton. At this size, one uses about 150 MB in each Python worker.
SHARD_BYTES = 2 * 2**20

_OVERLAP_SCHEMA = """struct<n_words: bigint, n_hit: bigint, longest_match: bigint, item_ids: array<string>,
    spans: array<struct<start: bigint, end: bigint, first_word: bigint, words: bigint>>,
    remaining_text: string>"""
_UNKNOWN = -1


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds at which a match with a benchmark item counts as a leak.

    Attributes:
        words: a match of at least this many words is a leak.
        coverage: a shorter match is also a leak if it covers at least this fraction of the item.
    """

    words: int = 10
    coverage: float = 1.0

    def window(self, item_word_count: int) -> int:
        """Return the minimum match length that counts as a leak for an item of this size."""
        return max(min(self.words, math.ceil(self.coverage * item_word_count)), 1)


class _BenchmarkIndex:
    """A suffix automaton over benchmark items, with the match windows that end at each state."""

    def __init__(self, items: pa.Table, limits: LeakThresholds):
        words = WordBatch(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_pylist()
        sequences = [symbols[start:end] for start, end in pairwise(words.bounds)]
        self._automaton = automaton = SuffixAutomaton(sequences)

        self._windows: dict[int, dict[int, list]] = defaultdict(dict)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            window_size = limits.window(len(sequence))
            for state in set(automaton.windows(sequence, window_size)):
                self._windows[state].setdefault(window_size, []).append(item_id)

        # For each state's suffix-link path, precompute the nearest state that has windows and the
        # minimum window size.
        self._nearest = [ROOT] * len(automaton.links)
        self._shortest = np.full(len(automaton.links), math.inf)
        for state in np.argsort(automaton.lengths)[1:].tolist():
            link = automaton.links[state]
            state_windows = self._windows.get(state, ())
            self._nearest[state] = state if state_windows else self._nearest[link]
            self._shortest[state] = min([self._shortest[link], *state_windows])

    def _ending(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the state and size of every window that is a suffix of this match."""
        while (state := self._nearest[state]) != ROOT:
            yield from (
                (state, size) for size in self._windows[state] if size <= length
            )
            state = self._automaton.links[state]

    def _leaks(self, words: WordBatch) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, last word index, state, length) per match that completes a window."""
        symbols = (
            pc.index_in(words.values, self._vocabulary).fill_null(_UNKNOWN).to_numpy()
        )
        stream = np.insert(symbols, words.bounds, _UNKNOWN)
        # An out-of-vocabulary word resets the automaton to its root, so a run of known words
        # shorter than the smallest window cannot be a leak and can be skipped.
        run_lengths = np.diff(np.flatnonzero(stream == _UNKNOWN))
        candidate_positions = np.flatnonzero(
            np.repeat(run_lengths > self._shortest.min(), run_lengths)
        )
        matches = self._automaton.matches(stream[candidate_positions].tolist())
        states, lengths = np.fromiter(
            matches, (np.int64, 2), len(candidate_positions)
        ).T
        is_leak = lengths >= self._shortest[states]
        leak_positions = candidate_positions[is_leak]
        text_indices = (
            np.searchsorted(words.bounds + np.arange(len(words.bounds)), leak_positions)
            - 1
        )
        columns = (
            text_indices,
            leak_positions - text_indices - 1,
            states[is_leak],
            lengths[is_leak],
        )
        return zip(*[column.tolist() for column in columns])

    def scan(self, texts: pa.Array, previous_overlaps: pa.Array) -> list[dict]:
        """Return each text's overlap with these items, merged with results from earlier shards."""
        words = WordBatch(texts, ALPHANUMERIC)
        hit_mask = np.zeros(len(words.starts), bool)
        windows_by_text = defaultdict(set)
        overlaps = []
        empty_overlap = {"n_hit": 0, "longest_match": 0, "item_ids": [], "spans": []}
        for text_idx, (word_count, previous) in enumerate(
            zip(np.diff(words.bounds), previous_overlaps.to_pylist())
        ):
            overlaps.append(
                {"n_words": word_count, **empty_overlap, **(previous or {})}
            )
            for span in overlaps[text_idx]["spans"]:
                hit_mask[words.bounds[text_idx] + span["first_word"] :][
                    : span["words"]
                ] = True
                windows_by_text[text_idx] = set()
        for text_idx, last_word, state, length in self._leaks(words):
            suffix_windows = list(self._ending(state, length))
            windows_by_text[text_idx].update(suffix_windows)
            hit_mask[
                last_word + 1 - max(size for _, size in suffix_windows) : last_word + 1
            ] = True
            overlaps[text_idx]["longest_match"] = max(
                overlaps[text_idx]["longest_match"], length
            )
        for text_idx, matched_windows in windows_by_text.items():
            item_ids = {
                item_id
                for state, size in matched_windows
                for item_id in self._windows[state][size]
            }
            item_ids = sorted(item_ids.union(overlaps[text_idx]["item_ids"]) - {None})
            overlaps[text_idx] |= {
                "item_ids": item_ids,
                **_remove_matched_spans(
                    texts[text_idx].as_py(), text_idx, words, hit_mask
                ),
            }
        return overlaps


def _remove_matched_spans(
    content: str, text_idx: int, words: WordBatch, hit_mask: np.ndarray
) -> dict:
    """Return one text's matched word count, its matched spans and the text with them removed."""
    offset = words.bounds[text_idx]
    text_mask = hit_mask[offset : words.bounds[text_idx + 1]]
    run_starts, run_ends = (
        np.flatnonzero(np.diff(text_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    text_indices = np.full(len(run_starts), text_idx)
    starts = words.code_points(text_indices, words.starts[offset + run_starts]).tolist()
    ends = words.code_points(text_indices, words.ends[offset + run_ends - 1]).tolist()
    spans = zip(starts, ends, run_starts.tolist(), (run_ends - run_starts).tolist())
    return {
        "n_hit": int(text_mask.sum()),
        "spans": [
            dict(zip(("start", "end", "first_word", "words"), span)) for span in spans
        ],
        "remaining_text": OMISSION.join(
            content[start:end] for start, end in zip([0, *ends], [*starts, None])
        ),
    }


def _join_previous_hits(
    documents: DataFrame, shard_hits: list[DataFrame], overlap_column: str
) -> DataFrame:
    """Add each text's merged hits as `overlap_column`. Duplicate texts share a `digest` key."""
    merged_overlap = struct(
        F.max("longest_match").alias("longest_match"),
        *[flatten(collect_set(field)).alias(field) for field in ("item_ids", "spans")],
    )
    previous_hits = materialize_as_parquet(
        reduce(DataFrame.union, shard_hits)
        .groupBy("digest")
        .agg(merged_overlap.alias(overlap_column))
    )
    keyed_documents = documents.select(struct("*").alias("row"), _digest())
    return measured_lookup(keyed_documents, previous_hits, ["digest"]).select(
        "row.*", overlap_column
    )


def _digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def _with_benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, limits: LeakThresholds, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with an added benchmark overlap column, and that column's name."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(F.sum(octet_length("text") + 1)).first()
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)
    overlap_column = unique_column_name(documents, "overlap")

    def scan_shard(shard: int, df: DataFrame) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        overlap = apply_text_udf(
            _BenchmarkIndex(shard_items.toArrow(), limits).scan,
            _OVERLAP_SCHEMA,
            col(overlap_column),
        )
        return df.withColumn(overlap_column, overlap)

    unscanned = documents.withColumn(overlap_column, lit(None).cast(_OVERLAP_SCHEMA))
    has_hits = col(overlap_column)["n_hit"] > 0
    hit_columns = [
        _digest(),
        *[
            f"{overlap_column}.{field}"
            for field in ("longest_match", "item_ids", "spans")
        ],
    ]
    shard_hits = [
        materialize_as_parquet(
            scan_shard(shard, unscanned).filter(has_hits).select(hit_columns)
        )
        for shard in range(num_shards - 1)
    ]
    return (
        scan_shard(
            num_shards - 1,
            (
                _join_previous_hits(documents, shard_hits, overlap_column)
                if shard_hits
                else unscanned
            ),
        ),
        overlap_column,
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: LeakThresholds = LeakThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing how each row's full `text` overlaps `benchmark` (`item_id`, `text`).

    The columns are `n_words`; `n_hit`, the number of leaked words; `longest_match`, the length of
    the longest leaked match; the sorted distinct `item_ids` as strings; and `spans`, the runs of
    leaked words as code point and word offsets. Existing columns with these names are replaced, and
    all others are kept. Null text has no words, and an item without words never matches. Null item
    ids are omitted from `item_ids`.
    """
    scanned, overlap_column = _with_benchmark_overlap(
        documents, benchmark, limits, shard_bytes
    )
    return with_struct_fields(
        scanned, col(overlap_column).dropFields("remaining_text")
    ).drop(overlap_column)


def remove_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: LeakThresholds = LeakThresholds(),
    max_hit_share: float = 0.5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Replace every span that `find_leaks` reports with `OMISSION`.

    A document whose fraction of leaked words exceeds `max_hit_share` is dropped instead. Rows
    without leaks are unchanged, including duplicate rows and rows with null text.
    """
    scanned, overlap_column = _with_benchmark_overlap(
        documents, benchmark, limits, shard_bytes
    )
    overlap = col(overlap_column)
    filtered = scanned.filter(overlap["n_hit"] <= max_hit_share * overlap["n_words"])
    return filtered.withColumn(
        "text", coalesce(overlap["remaining_text"], "text")
    ).drop(overlap_column)
