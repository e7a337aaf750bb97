"""Test packing against a chunk-by-chunk reference, and token ids against `tokenizers`."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_slots,
)
from gleanery.llm.queries import packed_documents
from gleanery.llm.tokenizer import (
    DEFAULT_TOKENIZER_FILE,
    TOKENIZER_DIR_ENV_VAR,
    Tokenizer,
)
from tests.llm.tables import generate_text, read
from tests.support import make_df, sort_rows, collect_sorted_rows

FOLDER = Path(os.environ[TOKENIZER_DIR_ENV_VAR])
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(
    str(FOLDER / DEFAULT_TOKENIZER_FILE)
)
TOKENIZER = Tokenizer((FOLDER / DEFAULT_TOKENIZER_FILE).read_text())


def encode_text(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def reference_packed_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    packed_lengths = []
    while large_lengths:
        packed_lengths.append(large_lengths.pop())
        if pair_candidates := [
            n for n in large_lengths if packed_lengths[-1] + n <= capacity
        ]:
            large_lengths.remove(pair_candidates[-1])
            packed_lengths[-1] += pair_candidates[-1]
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if fit_candidates := [
            used for used in packed_lengths if used + length <= capacity
        ]:
            packed_lengths[packed_lengths.index(max(fit_candidates))] += length
        else:
            packed_lengths.append(length)
    return sorted(packed_lengths)


def get_packed_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length) rows, asserting no gaps."""
    packed_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == packed_lengths[sequence_id]
        packed_lengths[sequence_id] += length
    assert sorted(packed_lengths) == list(range(len(packed_lengths)))
    return sorted(packed_lengths.values())


def test_packed_documents_match_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in read(corpus_dir, "documents", "doc_id", "text"):
        ids = np.array([*encode_text(text), 0], "<u4")
        start = 0
        for chunk_index, chunk in enumerate(
            np.split(ids, range(len(ids) - 2048, 0, -2048)[::-1])
        ):
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
            start += len(chunk)
    actual = collect_sorted_rows(packed_documents(spark, corpus_dir))
    assert [row[:5] for row in actual] == sort_rows(expected)
    placements = [
        (sequence_id, offset, length) for *_, length, _, sequence_id, offset in actual
    ]
    assert get_packed_lengths(placements) == reference_packed_lengths(
        [row[3] for row in actual], 2048
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80), st.integers(30, 70))
def test_histogram_plan_matches_per_chunk_packing(lengths, capacity):
    placements = []
    indices_by_length = defaultdict(list)
    for slots in plan_slots(Counter(lengths), capacity):
        for index in range(slots.count):
            sequence_index, slot_index = divmod(index, slots.per_sequence)
            offset = slots.offset + slot_index * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
            indices_by_length[slots.length].append(slots.first_piece + index)
    assert indices_by_length == {
        length: list(range(n)) for length, n in Counter(lengths).items()
    }
    assert get_packed_lengths(placements) == reference_packed_lengths(lengths, capacity)


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**9 + length**3 for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 10 * 2048


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"aZ1 \n\t'sé😀²\x00\x85\xa0\u2003中.", "<|endoftext|>", "the"]
        )
    )
)
def test_fast_tokenizer_matches_reference(fragments):
    assert TOKENIZER.encode("".join(fragments)).tolist() == encode_text(
        "".join(fragments)
    )


def test_tokenizes_long_whitespace_run():
    assert len(TOKENIZER.encode(" " * 1_100_000 + "x")) == 1_100_000


def test_loads_other_tokenizer_types(spark):
    path = str(FOLDER / "word_bpe_49k.json")
    expected = (
        tokenizers.Tokenizer.from_file(path)
        .encode("A Tale", add_special_tokens=False)
        .ids
    )
    assert Tokenizer.load(spark, path).encode("A Tale").tolist() == expected


def test_sequences_preserve_document_token_ids(spark):
    texts = [generate_text(n, n % 9) for n in range(60)]
    documents_df = make_df(spark, "doc_id bigint, text string", enumerate(texts))
    chunks_df = tokenize_and_chunk(
        documents_df, Tokenizer.load(spark), 64, end_id=50256
    )
    actual = {}
    for _, ids, doc_ids, lengths in assemble_sequences(
        pack_chunks(chunks_df, 64)
    ).collect():
        chunks = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        actual.update(zip(doc_ids, map(list, chunks)))
    assert actual == {n: [*encode_text(text), 50256] for n, text in enumerate(texts)}


def test_colliding_columns_are_preserved_or_replaced(spark):
    schema = "length int, row string, place int, offset string"
    chunks_df = make_df(spark, schema, [(3, "a", 1, "x")] * 2)
    assert collect_sorted_rows(pack_chunks(chunks_df, 8)) == [
        (3, "a", 1, 0, 0),
        (3, "a", 1, 3, 0),
    ]


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(make_df(spark, "length int", [(0,), (None,), (9,), (8,)]), 8)
