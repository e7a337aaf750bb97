"""Publish a stored crawl as the next version of the listings dataset."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from gleanery.listings.history import publish_current
from gleanery.listings.records import (
    LISTINGS,
    NUMERIC_FIELD_PATHS,
    UNREADABLE_VALUE,
    validate_hits,
    extract_listings,
    extract_errors,
)
from gleanery.operators.answers import MALFORMED_BODY
from gleanery.operators.changes import diff_by_key
from gleanery.operators.runs import (
    RUN_METADATA_COLUMNS,
    get_latest_run_time,
    get_run_at,
)
from gleanery.plans.bulk import TableFamily
from gleanery.plans.dataset import Dataset
from gleanery.sources.tables import RUN_TIME, load
from gleanery.workspace import checkpointed, new_scratch_dir

_log = logging.getLogger(__name__)


def refresh_listings(
    dataset: Dataset, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Publish the listings in `responses` and return the diff against the previous snapshot.

    Geometry is excluded from the diff because the same shape can be serialized in many ways.
    """
    table = dataset.table
    previous_snapshot = table.head()
    summary = dataset.publish(extract_listings(responses, run_time), run_time)
    old = table.read(previous_snapshot)
    new = table.read(summary.snapshot_id)
    return diff_by_key(
        old, new, dataset.manifest.keys, ignore=[*RUN_METADATA_COLUMNS, "geometry"]
    )


def refresh_strictly(
    country_tables: TableFamily, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Refresh each country's table unless its responses have a malformed body or invalid number.

    Failed requests do not block a refresh. The result has one row per country, with `outcome`,
    `bad_responses`, `first_bad_response` and the table's `current_rows`.
    """
    is_parse_error = col("reason").isin(MALFORMED_BODY, UNREADABLE_VALUE)
    errors = extract_errors(validate_hits(responses, NUMERIC_FIELD_PATHS))
    parse_errors = errors.filter(is_parse_error).select("country", "response_id")
    validation_results = checkpointed(
        parse_errors.unionByName(responses.select("country"), allowMissingColumns=True)
        .groupBy("country")
        .agg(
            count_distinct("response_id").alias("bad_responses"),
            F.min("response_id").alias("first_bad_response"),
        )
    )
    valid_countries = []
    for country, bad_responses, first_bad_response in validation_results.collect():
        if bad_responses:
            _log.warning(
                "%s not refreshed: response %s is unreadable",
                country,
                first_bad_response,
            )
        else:
            valid_countries.append(country)

    accepted_responses = responses.filter(col("country").isin(valid_countries))
    country_tables.replace(
        extract_listings(accepted_responses, run_time, ["country", "id"]),
        valid_countries,
        run_time,
    )
    row_counts = country_tables.read().groupBy("country").count()
    return validation_results.join(row_counts, "country", "left").select(
        "country",
        when(col("bad_responses") > 0, "failed")
        .otherwise("published")
        .alias("outcome"),
        "bad_responses",
        "first_bad_response",
        coalesce("count", lit(0)).alias("current_rows"),
    )


def listings_monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Replace last month's listings with this month's crawl and return the changes."""
    dataset = publish_current(spark, data_dir, output_root)
    changes = refresh_listings(
        dataset, load(spark, data_dir, "tile_responses"), run_time
    )
    output_fields = [
        (side, column) for column in ("min_price", "status") for side in ("old", "new")
    ]
    return changes.select(
        "id",
        "operation",
        *[col(side)[name].alias(f"{side}_{name}") for side, name in output_fields],
    )


def listings_strict_publish(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh each crawled country's table with strict validation and report the outcomes.

    Tables that do not yet exist under `location` are seeded with last month's listings.
    """
    responses = load(spark, data_dir, "tile_responses")
    history = load(spark, data_dir, "listing_history")
    location = location or new_scratch_dir(spark, "countries")
    country_tables = TableFamily(location, LISTINGS, responses, "country")
    new_countries = [
        country
        for country, table in country_tables.tables.items()
        if not table.last_id()
    ]
    previous_run_time = get_latest_run_time(history)
    country_tables.replace(
        get_run_at(history, previous_run_time), new_countries, previous_run_time
    )
    return refresh_strictly(country_tables, responses, run_time).drop(
        "first_bad_response"
    )
