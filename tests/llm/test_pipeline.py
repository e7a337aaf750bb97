"""Test the corpus pipeline end to end, from raw documents to packed sequences."""

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from gleanery.llm.queries import load
from gleanery.llm.tokenizer import Tokenizer
from tests.llm.tables import generate_text, read


def test_each_stage_transforms_previous_stage_output(spark, awkward_corpus, tmp_path):
    packed = corpus_pipeline.run(spark, awkward_corpus, str(tmp_path)).toArrow()
    tables = [pq.read_table(f"{awkward_corpus}/documents.parquet")]
    tables += [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.schema.equals(tables[0].schema) for table in tables)
    raw, non_toxic, deduplicated, decontaminated, redacted = (
        table["text"].to_pylist() for table in tables
    )

    assert sorted(non_toxic, key=str) == sorted(
        (t for t in raw if "dolt" not in str(t)), key=str
    )
    assert len(deduplicated) == len(set(deduplicated))
    assert [
        str(text).lower().startswith(generate_text(4, 600)) for text in deduplicated
    ].count(True) == 1
    assert f"😀 {generate_text(5, 90)}\n[…]" in "".join(map(str, decontaminated))
    assert generate_text(1, 30, 9000) not in " ".join(map(str, decontaminated)).lower()
    assert set(redacted) - set(decontaminated) == {
        "é😀 <EMAIL>, <IP> <EMBEDDED_CARD> or <PHONE>."
    }
    assert generate_text(3, 40_000) in redacted and len(redacted) == len(decontaminated)
    modified_rows = [
        row for row in tables[-1].to_pylist() if row not in tables[0].to_pylist()
    ]
    assert len(modified_rows) == 2 and all(
        row["n_chars"] == len(row["text"]) for row in modified_rows
    )
    assert set(packed["doc_id"].to_pylist()) == set(tables[-1]["doc_id"].to_pylist())


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_sequences_preserve_all_tokens_and_match_layout_count(
    spark, awkward_corpus, tmp_path
):
    stages = corpus_pipeline.SEQUENCE_STAGES[-1:]
    sequences = corpus_pipeline.run(
        spark, awkward_corpus, str(tmp_path), stages
    ).collect()
    tokenizer = Tokenizer.load(spark)
    texts = read(awkward_corpus, "documents", "text")
    expected = [
        token for (text,) in texts for token in (*tokenizer.encode(text or ""), 0)
    ]
    assert sorted(
        np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    ) == sorted(expected)
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 2048 for row in sequences)
    documents_df = load(spark, awkward_corpus, "documents")
    layout_df = corpus_pipeline.pack_sequences(spark, documents_df, awkward_corpus)
    assert len(sequences) == layout_df.select("sequence_id").distinct().count()
