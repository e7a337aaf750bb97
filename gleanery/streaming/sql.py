"""DuckDB reference queries that the tests compare with the streaming jobs' final tables."""

from gleanery.climate.sql import (
    CLEAN_READINGS,
    WATERMARK,
    STORED_COLUMNS,
    TYPED_READINGS,
)
from gleanery.listings.sql import HITS

STREAM_READINGS_UPSERT_SQL = f"""
    SELECT reading_id, {STORED_COLUMNS} FROM {CLEAN_READINGS}
    WHERE station_id IS NOT NULL AND date IS NOT NULL"""

STREAM_READINGS_APPEND_SQL = f"""
    SELECT DISTINCT reading_id, year(date)::INT AS year, month(date)::INT AS month, {STORED_COLUMNS}
    FROM {TYPED_READINGS} WHERE date > {WATERMARK}"""

STREAM_LISTINGS_DEDUPE_SQL = f"""
    SELECT id, response_id, country, area_name, name, developer_name, min_price, status,
        count(*) OVER (PARTITION BY id) AS hits
    FROM {HITS} WHERE id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY area_name NULLS LAST, response_id, position) = 1"""

STREAM_CRAWL_HEALTH_SQL = """
    SELECT country, date_trunc('minute', fetched_at) AS window_start, count(*) AS requests,
        count(*) FILTER (status = 200) AS succeeded, count(*) FILTER (status = 429) AS throttled,
        count(*) FILTER (status IS NULL) AS timed_out,
        requests - succeeded - throttled - timed_out AS other_failures,
        coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM tile_responses GROUP BY 1, 2"""

STREAM_REGISTRY_UPDATES_SQL = """
    SELECT dataset_id, snapshot_id AS current_snapshot_id, created_at AS updated_at, operation,
        count(*) OVER (PARTITION BY dataset_id) AS snapshots, id IS NOT NULL AS listed, category
    FROM snapshot_log LEFT JOIN dataset_registry ON id = dataset_id
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY dataset_id)"""
