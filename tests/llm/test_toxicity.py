"""Test the toxicity classifier trained on document-level labels. All insults are synthetic."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from gleanery.llm.queries import load, toxicity_model, toxicity_scores
from gleanery.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.tables import generate_text, read
from tests.support import make_df, sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark, awkward_corpus):
    return toxicity_model(spark, awkward_corpus)


def test_scores_every_row(spark, corpus_dir):
    actual = collect_sorted_rows(toxicity_scores(spark, corpus_dir))
    assert [row[:1] for row in actual] == sort_rows(
        read(corpus_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted, sentences in actual:
        assert held_out == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
        )
        assert 0 <= score <= 1 and predicted == (score >= 0.5) == bool(sentences)


def test_accuracy_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels = dict(read(data_dir, "labels", "doc_id", "toxic"))
    held_out = collect_sorted_rows(toxicity_scores(spark, data_dir).filter("held_out"))
    y_true, y_pred = np.array(
        [(labels[r[0]], r[3]) for r in held_out if r[0] in labels], bool
    ).T
    assert y_pred[y_true].mean() >= 0.85 and y_pred[~y_true].mean() <= 0.01


def test_held_out_labels_do_not_affect_training(spark, awkward_corpus, model, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = load(spark, awkward_corpus, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{awkward_corpus}/documents.parquet")
    assert (
        toxicity_model(spark, str(tmp_path)).weights.tolist() == model.weights.tolist()
    )


def test_locates_toxic_sentence_in_long_text(spark, model):
    text = f"é😀 {generate_text(1, 20_000)}. So, YOU “DOLT”! {generate_text(2, 50)}"
    documents_df = make_df(spark, "text string, toxicity string", [(text, "replaced")])
    ((_, score, sentences),) = collect_sorted_rows(score_toxicity(documents_df, model))
    assert score > 0.5
    assert [text[span["start"] : span["end"]] for span in sentences] == [
        "So, YOU “DOLT”!"
    ]


def test_sentence_scores_combine_by_noisy_or(model):
    texts = ["", generate_text(3, 50_000), "you dolt", "you dolt\nyou dolt. You dolt"]
    empty, clean, one_insult, three_insults = (
        1 - score for score, _ in model.judge(pa.array(texts))
    )
    assert empty > 0.9 and clean > 0.5
    assert math.isclose(three_insults / empty, (one_insult / empty) ** 3, rel_tol=1e-6)


def test_training_respects_max_examples(spark, awkward_corpus):
    input_dfs = [load(spark, awkward_corpus, name) for name in ("documents", "labels")]
    assert len(train_toxicity(*input_dfs, max_examples=2).cues) == 0


def test_saved_model_round_trips_and_is_never_overwritten(spark, model, tmp_path):
    texts = pa.array(["", f"{generate_text(4, 200)}. You dolt."])
    model_path = str(tmp_path / "model")
    model.save(spark, model_path)
    assert ToxicityModel.load(spark, model_path).judge(texts) == model.judge(texts)
    with pytest.raises(FileExistsError):
        model.save(spark, model_path)
