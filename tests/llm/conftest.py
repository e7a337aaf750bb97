"""Corpus fixtures for the training-data operators: sample, edge-case and empty tables."""

import pyarrow.parquet as pq
import pytest

from tests.llm.tables import SCHEMAS, build_edge_case_tables
from tests.support import make_arrow_table


def _write_tables(output_dir, tables: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory) -> str:
    return _write_tables(
        tmp_path_factory.mktemp("awkward_corpus"), build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["medium_dir", "awkward_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)
