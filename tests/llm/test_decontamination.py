"""Test the suffix automaton and benchmark leak detection against a sliding-window reference."""

import hashlib
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.automaton import SuffixAutomaton
from gleanery.llm.decontamination import LeakThresholds, find_leaks, remove_leaks
from gleanery.llm.queries import benchmark_leaks
from tests.llm.tables import generate_text, read
from tests.support import get_executed_plan, make_df, sort_rows, collect_sorted_rows

DOCUMENTS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_contamination(
    documents: list[tuple], items: list[tuple], thresholds: LeakThresholds
) -> list[tuple]:
    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        size = thresholds.window(len(words := tokenize_words(text)))
        for start in range(len(words) - size + 1):
            ngram_index[words[start : start + size]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in documents:
        words = tokenize_words(text)
        hit_positions = set()
        leaked_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    leaked_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, leaked_ids - {None})),
            )
        )
    return results


def test_benchmark_leaks_match_reference(spark, corpus_dir):
    documents = read(corpus_dir, "documents", "doc_id", "text")
    items = read(corpus_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_hits,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_hits > 0,
        )
        for doc_id, num_words, num_hits, ids in find_contamination(
            documents, items, LeakThresholds(10, 1.0)
        )
    ]
    assert collect_sorted_rows(
        benchmark_leaks(spark, corpus_dir).drop("longest_match")
    ) == sort_rows(expected)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in "|".join(items))
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.matches(text.encode())] == expected
    assert len(automaton.edges) <= 2 * sum(map(len, items)) + 1


def test_sharded_benchmark_matches_single_automaton(spark):
    documents = [(n, generate_text(n, 60, vocabulary=7)) for n in range(40)]
    items = [(n, generate_text(100 + n, 4 + n, vocabulary=7)) for n in range(12)]
    input_dfs = make_df(spark, DOCUMENTS, documents), make_df(spark, ITEMS, items)
    thresholds = LeakThresholds(words=5, coverage=0.6)
    unsharded_df, sharded_df = (
        find_leaks(*input_dfs, thresholds, size).drop("text") for size in (10**6, 120)
    )
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(unsharded_df)
    assert collect_sorted_rows(
        unsharded_df.drop("longest_match", "spans")
    ) == find_contamination(documents, items, thresholds)
    assert "Exchange" not in get_executed_plan(unsharded_df)


def test_removes_leaked_spans_and_drops_heavily_contaminated_documents(spark):
    texts = ["É😀 x, B-c D! y z", "a b c d e x", "b c x d", None, "a b b c d c u v w"]
    items_df = make_df(spark, ITEMS, [(1, "a b c d e")])
    cleaned_df = remove_leaks(
        make_df(spark, DOCUMENTS, enumerate(texts)), items_df, LeakThresholds(words=3)
    )
    expected = [
        (0, "É😀 x, […]! y z"),
        (2, "b c x d"),
        (3, None),
        (4, "a b […] c u v w"),
    ]
    assert collect_sorted_rows(cleaned_df) == expected
    assert (
        find_leaks(cleaned_df, items_df, LeakThresholds(words=3))
        .filter("n_hit > 0")
        .isEmpty()
    )
