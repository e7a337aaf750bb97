"""Dataset pipeline definitions: a manifest, a transformation and a write strategy.

A recipe is written in Python, or declared in TOML with a Spark SQL query over the table `source`.
See `gleanery/climate/station_months.toml` for an example.
"""

import tomllib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.times import to_utc
from gleanery.plans.dataset import Dataset, Manifest, RunSummary
from gleanery.plans.reader import run_sql_query
from gleanery.plans.refresh import HighWaterMark, append_incremental, upsert
from gleanery.sources.api import (
    RequestConfig,
    extract_response_records,
    extract_file_records,
)
from gleanery.sources.json_files import is_url, read_records
from gleanery.sources.parquet import Layout
from gleanery.sources.web import HttpSource, Source
from gleanery.workspace import temporary_table

WRITE_STRATEGIES = ("replace", "append", "incremental", "upsert")


@dataclass(frozen=True)
class Recipe:
    """Configuration for a scheduled run of one dataset.

    Attributes:
        source: the input table name, path or URL to read records from.
        extract: takes the source records and the run time, and returns the rows to publish.
        strategy: `replace` the table, `append` to it, append only rows above the `cursor`
            high-water mark (`incremental`), or `upsert` on the manifest's keys.
        first_mark: the initial high-water mark (exclusive) for loading an empty table.
        source_schema: the source schema as DDL; inferred if omitted.
        min_records: the minimum row count for `replace`. By default, a run fails only if it
            would empty a non-empty table.
        requests: HTTP request settings, and the path to the records within responses or files.
        placed: whether `extract` already partitions its output for the manifest's layout, so
            `replace` can skip the shuffle.
    """

    manifest: Manifest
    source: str
    extract: Callable[[DataFrame, datetime], DataFrame]
    strategy: str = "replace"
    cursor: str | None = None
    first_mark: HighWaterMark = None
    source_schema: str | None = None
    min_records: int | None = None
    requests: RequestConfig = RequestConfig()
    placed: bool = False

    def __post_init__(self):
        if self.strategy not in WRITE_STRATEGIES:
            raise ValueError(f"strategy must be one of {', '.join(WRITE_STRATEGIES)}")
        if self.strategy == "incremental" and not self.cursor:
            raise ValueError("an incremental load needs a cursor")
        if self.strategy == "upsert" and not self.manifest.keys:
            raise ValueError("an upsert needs keys")

    @classmethod
    def from_toml(cls, text: str) -> "Recipe":
        """Parse a recipe from `[manifest]`, `[requests]` and `[run]`. Its SQL may use `:run_time`."""
        config = tomllib.loads(text)
        manifest_config = config["manifest"]
        run_config = config["run"]
        layout = Layout.from_dict(manifest_config.pop("layout", {}))
        sql = run_config.pop("sql")
        requests = RequestConfig(**config.get("requests", {}))

        def extract(source_df: DataFrame, run_time: datetime) -> DataFrame:
            return run_sql_query(
                source_df, "source", sql, {"run_time": to_utc(run_time)}
            )

        return cls(
            Manifest(layout=layout, **manifest_config),
            extract=extract,
            requests=requests,
            **run_config,
        )

    def publish(
        self,
        spark: SparkSession,
        output_root: str | None,
        run_time: datetime,
        source: Source | str | None = None,
    ) -> RunSummary:
        """Read records from `source`, which defaults to the recipe's own, and pass them to `run`.

        API responses are first persisted to the `responses` side table to avoid resending requests.
        """
        dataset = Dataset(spark, self.manifest, output_root)
        source = source or self.source
        records_path = self.requests.records_path
        schema = self.source_schema
        if isinstance(source, str) and is_url(source):
            source = HttpSource(source)
        if isinstance(source, Source):
            responses_table = dataset.side_table("responses")
            snapshot = responses_table.replace(
                self.requests.send(spark, source), at=run_time
            )
            source_df = extract_response_records(
                responses_table.read(snapshot), records_path, schema
            )
        elif records_path:
            source_df = extract_file_records(spark, source, records_path, schema)
        else:
            source_df = read_records(spark, source, schema)
        return self.run(dataset, source_df, run_time)

    def run(
        self, dataset: Dataset, source_df: DataFrame, run_time: datetime
    ) -> RunSummary:
        """Transform `source_df` and publish the result as the next version of `dataset`."""
        output_df = self.extract(source_df, run_time)
        table = dataset.table
        if self.strategy == "replace":
            return dataset.publish(
                output_df, run_time, self.min_records, placed=self.placed
            )
        if self.strategy == "append":
            snapshot = table.append(output_df, at=run_time)
        elif self.strategy == "incremental":
            snapshot = append_incremental(
                table, output_df, self.cursor, self.first_mark, at=run_time
            )
        else:
            with temporary_table(dataset.spark, output_df) as batch:
                snapshot = upsert(table, batch, self.manifest.keys, at=run_time)
        return dataset.summarize(snapshot)
