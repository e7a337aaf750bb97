"""Property tests comparing table versions to an in-memory model after random refreshes."""

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gleanery.operators.joins import BROADCAST_THRESHOLD_CONF
from gleanery.plans.refresh import (
    append_incremental,
    delete_where,
    replace_where,
    upsert,
)
from gleanery.sources.parquet import Layout
from gleanery.sources.versioned import VersionedTable
from tests.support import make_df, sort_rows, collect_sorted_rows

FIELDS = "station string, day int, degrees int"
ROWS = st.tuples(
    *map(st.sampled_from, (["a", "b", "", None], [1, 2, 3, None], [0, 20, None]))
)
BATCHES = st.lists(ROWS, min_size=2, max_size=8)
REFRESH_OPERATIONS = st.sampled_from(
    ["upsert", "delete", "swap", "append", "load", "restore"]
)
LAYOUTS = {
    "flat": Layout(),
    "folders": Layout(["station", "odd"], derived={"odd": "day % 2"}),
    "sorted": Layout(["day"], descending="degrees"),
}


def apply_refresh(
    table: VersionedTable, operation: str, batch: list, versions: list[list]
) -> list:
    """Apply a refresh operation to the table and return the expected rows."""
    current = versions[-1]
    batch_df = make_df(table.spark, FIELDS, batch)
    match operation:
        case "upsert":
            upsert(table, batch_df, ["station"])
            stations = {station for station, _, _ in batch} - {None}
            return [row for row in current if row[0] not in stations] + batch
        case "delete":
            delete_where(table, col("degrees") > 15)
            return [row for row in current if row[2] != 20]
        case "swap":
            replace_where(table, col("day") == 2, batch_df)
            return [row for row in current if row[1] != 2] + [
                row for row in batch if row[1] == 2
            ]
        case "append":
            table.append(batch_df)
            return current + batch
        case "load":
            append_incremental(table, batch_df, "day")
            watermark = max((day or 0 for _, day, _ in current), default=0)
            return current + [row for row in batch if (row[1] or 0) > watermark]
        case "restore":
            table.restore(len(versions) // 2 + 1)
            return versions[len(versions) // 2]


@pytest.mark.parametrize("layout", LAYOUTS)
@search_settings(
    max_examples=5,
    derandomize=True,
    deadline=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    BATCHES,
    st.lists(
        st.tuples(REFRESH_OPERATIONS, BATCHES, st.booleans()), min_size=4, max_size=6
    ),
)
def test_refreshes_match_reference_model(
    spark, settings, tmp_path_factory, layout, initial, steps
):
    table = VersionedTable(
        spark, tmp_path_factory.mktemp("table"), FIELDS, LAYOUTS[layout]
    )
    table.replace(make_df(spark, FIELDS, initial))
    versions = [initial]
    for operation, batch, broadcast in steps:
        settings({BROADCAST_THRESHOLD_CONF: "10000" if broadcast else "0"})
        versions.append(apply_refresh(table, operation, batch, versions))
    expected = [
        (*row, version)
        for version, rows in enumerate(versions, start=1)
        for row in rows
    ]
    assert collect_sorted_rows(table.read_every_version()) == sort_rows(expected)
