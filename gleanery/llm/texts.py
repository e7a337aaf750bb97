"""Utilities for processing texts in size-bounded Arrow batches and splitting them into words."""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

TEXT_BATCH_BYTES = 4 * 2**20


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Word character classes, applied after lowercasing A-Z. Both include all non-ASCII characters.
NON_WHITESPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of `texts` of about `batch_bytes` bytes each. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // batch_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def apply_text_udf(
    batch_fn: Callable[..., Sequence], return_type: str, *extra_columns: Column
) -> Column:
    """Apply `batch_fn(texts, *extra_columns)` to `text` as an Arrow UDF returning one value per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            batch_fn(*[c[batch_slice] for c in columns])
            for batch_slice in iter_batch_slices(columns[0])
        ]
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(
        sanitize_text(), *extra_columns
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `values` and their start offsets, plus a final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b""
    ), offsets - offsets[0]


def from_bytes_and_offsets(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class WordBatch:
    """A batch of texts split into words, in order, with A-Z lowercased.

    Attributes:
        content: concatenated, lowercased bytes of all texts. All offsets index into this buffer.
        text_offsets: start offset of each text, followed by the end offset of the last one.
        starts, ends: start and end offsets of each word.
        bounds: number of words before each text, followed by the total word count.
        values: the words as an Arrow binary array.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes):
        content, self.text_offsets = to_bytes_and_offsets(texts)
        self.content = content.lower()
        is_word_byte = np.frombuffer(self.content.translate(word_byte_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        word_bytes = np.frombuffer(self.content, np.uint8)[is_word_byte]
        self.values = from_bytes_and_offsets(
            word_bytes, np.append(0, np.cumsum(self.ends - self.starts))
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.content, np.uint8) >> 6 == 2)

    def code_points(self, texts: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets into `content` to code point offsets relative to each text's start."""
        byte_ranges = np.stack([self.text_offsets[texts], byte_offsets])
        start, end = byte_ranges - np.searchsorted(
            self._continuation_bytes, byte_ranges
        )
        return end - start
