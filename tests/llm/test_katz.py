"""Test the Katz back-off model against a dictionary-based version of the textbook recursion."""

import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.katz import KatzModel, train_katz
from gleanery.llm.ngrams import sum_counts_by_key
from gleanery.llm.packets import decode_packets, encode_packets
from gleanery.llm.queries import katz_scores
from gleanery.llm.word_ids import Vocabulary, encode_corpus
from tests.llm.tables import generate_text, read
from tests.support import make_df, sort_rows, collect_sorted_rows

END_TOKEN = b" "


def tokenize(text: str | None) -> list[bytes]:
    return [
        *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
        END_TOKEN,
    ]


class ReferenceKatzModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.grams(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.types = Counter(
            (len(c), n) for c, counts in self.after.items() for n in counts.values()
        )
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def grams(self, text):
        padded = (END_TOKEN,) * (self.order - 1) + tuple(tokenize(text))
        return [
            (padded[n : n + self.order - 1], word)
            for n, word in enumerate(tokenize(text))
        ]

    def ratio(self, context_length: int, count: int) -> float:
        n = [self.types[context_length, r] for r in range(7)]
        if count > 5 or n[1] in (0, 6 * n[6]):
            return 1
        correction = 6 * n[6] / n[1]
        discount = ((count + 1) * n[count + 1] / (n[count] * count) - correction) / (
            1 - correction
        )
        return discount if 0 < discount < 1 else 1

    def _seen(self, context) -> dict:
        counts = self.after[context]
        discounted_counts = {
            word: n * self.ratio(len(context), n) for word, n in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        return {word: n / total for word, n in discounted_counts.items()}

    def _weight(self, context) -> float:
        seen_probs = self.seen(context)
        if not context:
            return (1 - math.fsum(seen_probs.values())) / (len(seen_probs) + 1)
        lower_order_mass = math.fsum(
            self.probability(context[1:], word) for word in seen_probs
        )
        return (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text) -> float:
        return sum(math.log10(self.probability(*ngram)) for ngram in self.grams(text))


def test_katz_scores_match_reference(spark, corpus_dir):
    documents = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text in read(corpus_dir, "documents", "doc_id", "text")
    ]
    reference = ReferenceKatzModel(
        [text for _, held_out, text in documents if not held_out], 2
    )
    expected = []
    total_tokens = reference.after[()].total()
    vocab_size = len(reference.after[()])
    for doc_id, held_out, text in documents:
        counts = [reference.after[()][token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (total_tokens + vocab_size + 1))
            for count in counts
        )
        num_known = np.count_nonzero(counts)
        expected.append(
            (
                doc_id,
                held_out,
                len(counts),
                num_known,
                total_tokens,
                unigram_score,
                reference.score(text),
            )
        )
    actual = collect_sorted_rows(katz_scores(spark, corpus_dir))
    for row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert row[:5] == expected_row[:5] and row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize("order", [3, 4])
def test_sharded_higher_order_model_matches_reference_on_new_texts(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr("gleanery.llm.katz.SHARD_TOKENS", 200)
    texts = [generate_text(n, 100, vocabulary=300) for n in range(90)] + [
        "w1 w2 " * 100
    ] * 20
    reference = ReferenceKatzModel(texts, order)
    schema = "doc_id bigint, text string"
    corpus = encode_corpus(
        make_df(spark, schema, enumerate(texts)), str(tmp_path / "training")
    )
    model = train_katz(corpus, order, str(tmp_path / "model"), shard_tokens=1000)
    assert model.top.sharding.spreads.max() > 8 and model.top.discounts.taken[1] > 0

    words = [word.decode() for word in reference.after[()]]
    eval_texts = [f"w1 w2 {word}" for word in [*words, "unseen"]] + [
        generate_text(999, 900, 600),
        *texts[:5],
    ]
    eval_df = make_df(spark, schema, enumerate(eval_texts))
    vocabulary = Vocabulary.load(spark, str(tmp_path / "training"))
    reloaded = KatzModel.load(spark, vocabulary, order, str(tmp_path / "model"))
    scored_df = reloaded.score(
        encode_corpus(eval_df, str(tmp_path / "new"), vocabulary=vocabulary)
    )
    scores = [
        score for _, score in collect_sorted_rows(scored_df.select("doc_id", "score"))
    ]
    assert scores == pytest.approx(
        [reference.score(text) for text in eval_texts], rel=1e-9
    )

    for context in [
        (b"w1", b"w2"),
        (END_TOKEN, END_TOKEN),
        (b"w1",),
        (b"w9", b"unseen"),
        (),
    ]:
        unseen_mass = (len(words) + 1) * reference.probability(context, b"unseen")
        known_mass = math.fsum(
            reference.probability(context, word.encode()) for word in words
        )
        assert known_mass + unseen_mass == pytest.approx(1, abs=1e-12)


ROWS = st.lists(
    st.tuples(*[st.sampled_from([0, 1, 127, 128, 2**14, 2**35])] * 4), max_size=30
)


@settings(deadline=None)
@given(ROWS)
def test_packet_encoding_round_trips(rows):
    matrix = np.array(sorted(rows), np.int64).reshape(-1, 4)
    packets = encode_packets(matrix, matrix[:, 1] % 3)
    expected = sorted(sorted(rows), key=lambda row: row[1] % 3)
    assert [tuple(row) for row in decode_packets(packets, 4)] == expected


@settings(deadline=None)
@given(ROWS)
def test_sum_counts_by_key_handles_large_ids(rows):
    totals = Counter()
    for *ngram, count in rows:
        totals[tuple(ngram)] += count
    merged = sum_counts_by_key(np.array(rows, np.int64).reshape(-1, 4))
    assert merged.tolist() == sorted([*ngram, count] for ngram, count in totals.items())
