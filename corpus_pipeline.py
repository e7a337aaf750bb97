"""Pipeline that turns raw documents into packed training sequences or only their packing layout.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. Every stage but the last preserves the columns of `docs`. Null texts, duplicate
rows and extra columns are handled as each operator documents. Empty input yields empty output.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gleanery.llm.decontamination import remove_leaks
from gleanery.llm.frames import materialize, unique_column_name
from gleanery.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from gleanery.llm.personal_data import redact_personal_data
from gleanery.llm.queries import load, build_packing_layout, toxicity_model
from gleanery.llm.simhash import drop_near_duplicates
from gleanery.llm.tokenizer import Tokenizer
from gleanery.llm.toxicity import drop_toxic
from gleanery.session import build_session
from gleanery.sources.files import join_path
from gleanery.workspace import new_scratch_dir

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def _apply_text_edit(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and update `n_chars`, if present, for rows whose text length changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    old_length_col = unique_column_name(docs, "before")
    length = F.length("text")
    n_chars = when(length != col(old_length_col), length).otherwise(col("n_chars"))
    return (
        transform(docs.withColumn(old_length_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_length_col)
    )


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark and drop mostly contaminated documents."""
    return _apply_text_edit(
        docs, partial(remove_leaks, benchmark=load(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders."""
    return _apply_text_edit(docs, redact_personal_data)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_layout(docs)


def build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row of token ids per training sequence."""
    return assemble_sequences(
        pack_chunks(tokenize_and_chunk(docs, Tokenizer.load(spark)))
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]
SEQUENCE_STAGES = [*STAGES[:-1], ("sequences", build_sequences)]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages: Sequence[Stage] = STAGES,
) -> DataFrame:
    """Run the stages on `documents`, materializing each result under `output_dir`."""
    docs = load(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), join_path(output_dir, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result of each stage")
    parser.add_argument(
        "--layout-only", action="store_true", help="place pieces, but store no ids"
    )
    arguments = parser.parse_args()
    chosen = STAGES if arguments.layout_only else SEQUENCE_STAGES
    run(build_session(), arguments.tables, arguments.output, chosen)
