"""What the climate queries return, restated in plain DuckDB SQL. The tests compare the two."""

from gleanery.functions.sql import parse_double_sql

STORED_COLUMNS = (
    "extracted_at, station_id, country, date, temperature_c, precipitation_mm"
)
WATERMARK = "(SELECT coalesce(max(date), DATE '2020-01-01') FROM climate_archive)"

TYPED_READINGS = f"""(
    SELECT *, {parse_double_sql("temperature")} AS temperature_c
    FROM station_readings WHERE status_code = 200)"""

CLEAN_READINGS = f"""(
    FROM {TYPED_READINGS} QUALIFY row_number() OVER (
        PARTITION BY station_id, date ORDER BY extracted_at DESC, reading_id DESC) = 1)"""


def _upsert_sql(
    stored: str, batch: str, same_key: str = "b.station_id = s.station_id"
) -> str:
    return f"""FROM {stored} s WHERE NOT EXISTS (FROM {batch} b WHERE {same_key})
        UNION ALL FROM {batch}"""


def _replace_2024_sql(stored: str) -> str:
    return f"""FROM {stored} WHERE year(date) IS DISTINCT FROM 2024
        UNION ALL FROM climate_revisions WHERE year(date) = 2024"""


READINGS_DISTINCT_SQL = "SELECT DISTINCT * FROM station_readings"

CLIMATE_FULL_REFRESH_SQL = f"""
    SELECT {STORED_COLUMNS}, coalesce(station_name, 'Unknown') AS station_name
    FROM {CLEAN_READINGS}"""

CLIMATE_INCREMENTAL_LOAD_SQL = f"""
    SELECT * FROM climate_archive
    UNION ALL SELECT {STORED_COLUMNS} FROM {CLEAN_READINGS} WHERE date > {WATERMARK}"""

CLIMATE_LATE_BACKFILL_SQL = f"""
    SELECT {STORED_COLUMNS} FROM {CLEAN_READINGS} ANTI JOIN climate_archive USING (station_id, date)
    WHERE station_id IS NOT NULL AND date <= {WATERMARK}"""

CLIMATE_STATION_CURSOR_LOAD_SQL = f"""
    WITH marks AS (
        SELECT station_id, coalesce(max(date), DATE '2020-01-01') AS old_mark
        FROM (SELECT station_id, date FROM climate_archive
            UNION ALL SELECT station_id, NULL FROM {TYPED_READINGS})
        WHERE station_id IS NOT NULL GROUP BY station_id)
    SELECT station_id, old_mark, coalesce(max(date) FILTER (date > old_mark), old_mark) AS new_mark,
        count(DISTINCT date) FILTER (date > old_mark) AS rows_appended,
        count(DISTINCT date) FILTER (date <= old_mark) AS days_skipped
    FROM marks LEFT JOIN {TYPED_READINGS} USING (station_id) GROUP BY station_id, old_mark"""

CLIMATE_LOAD_RESTART_SQL = """
    WITH days AS (
        SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(extracted_at)))::DATE
            AS run_month, station_id, date
        FROM station_readings WHERE status_code = 200),
    runs AS (
        SELECT run_month, greatest(DATE '2020-01-01', max(max(date)) OVER (
            ORDER BY run_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
        FROM days GROUP BY run_month)
    SELECT run_month, mark, count(*) FILTER (date > mark) AS rows_appended,
        (sum(count(*) FILTER (date > mark)) OVER (ORDER BY run_month))::BIGINT AS rows_after
    FROM runs JOIN days USING (run_month) GROUP BY run_month, mark"""

CLIMATE_CHECKED_PUBLISH_SQL = f"""
    SELECT reading_id, station_id, date, coalesce(fault, if(row_number() OVER (
        PARTITION BY fault, station_id, date ORDER BY extracted_at DESC, reading_id DESC) = 1,
        'published', 'superseded')) AS verdict, deliveries
    FROM (SELECT *, CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed_status'
            WHEN station_id IS NULL OR date IS NULL THEN 'missing_key'
            WHEN temperature IS NOT NULL AND {parse_double_sql("temperature")} IS NULL
                THEN 'bad_temperature' END AS fault
        FROM (SELECT *, count(*) AS deliveries FROM station_readings GROUP BY ALL))"""

CLIMATE_APPEND_SQL = (
    "SELECT * FROM climate_archive UNION ALL SELECT * FROM climate_revisions"
)

CLIMATE_STATION_UPSERT_SQL = _upsert_sql(
    "climate_archive", "(SELECT DISTINCT * FROM climate_revisions)"
)

CLIMATE_DAY_UPSERT_SQL = _upsert_sql(
    "climate_archive",
    "climate_revisions",
    "b.station_id = s.station_id AND b.date = s.date",
)

CLIMATE_DELETE_WHERE_SQL = (
    "SELECT * FROM climate_archive WHERE country IS DISTINCT FROM 'XBE'"
)

CLIMATE_REPLACE_YEAR_SQL = _replace_2024_sql("climate_archive")

CLIMATE_ROLLBACK_SQL = f"""
    SELECT snapshot_id::BIGINT AS snapshot_id, country, count(*) AS row_count,
        count(DISTINCT station_id) AS stations, max(date) AS max_date
    FROM (SELECT 1 AS snapshot_id, * FROM climate_archive
        UNION ALL SELECT 2, * FROM climate_archive WHERE country IS DISTINCT FROM 'XAR'
        UNION ALL SELECT 3, * FROM climate_archive
        UNION ALL SELECT 4, * FROM ({CLIMATE_APPEND_SQL}))
    GROUP BY ALL"""

CLIMATE_VERSION_SEQUENCE_SQL = f"""
    WITH v1 AS (FROM climate_archive),
    v2 AS (FROM v1 UNION ALL FROM climate_revisions WHERE date > {WATERMARK}),
    v3 AS ({_upsert_sql("v2", "climate_revisions")}),
    v4 AS (FROM v3 WHERE (temperature_c > 15) IS NOT TRUE),
    v5 AS ({_replace_2024_sql("v4")}),
    v6 AS (FROM v3)
""" + " UNION ALL ".join(
    f"""SELECT {number}::BIGINT AS snapshot_id, count(*) AS row_count,
        count(DISTINCT station_id) AS stations, max(date) AS max_date,
        sum(temperature_c) AS temperature_sum FROM v{number}"""
    for number in range(1, 7)
)

CLIMATE_UPSERT_IMPACT_SQL = """
    WITH old AS (SELECT station_id, count(*) AS size, list_distinct(list(date)) AS days
        FROM climate_archive GROUP BY station_id),
    new AS (SELECT station_id, count(*) AS size, list_distinct(list(date)) AS days
        FROM climate_revisions WHERE station_id IS NOT NULL GROUP BY station_id)
    SELECT station_id, rows_removed, rows_inserted, had - shared AS days_lost,
        has - shared AS days_gained, shared AS days_replaced
    FROM (SELECT station_id, coalesce(old.size, 0) AS rows_removed, new.size AS rows_inserted,
            coalesce(len(old.days), 0) AS had, len(new.days) AS has,
            coalesce(len(list_intersect(old.days, new.days)), 0) AS shared
        FROM new LEFT JOIN old USING (station_id))"""

CLIMATE_KEYLESS_DIFF_SQL = f"""
    WITH old AS (SELECT * EXCLUDE (extracted_at) FROM climate_archive),
    new AS (
        SELECT * EXCLUDE (extracted_at) FROM ({_upsert_sql("climate_archive", "climate_revisions")}))
    SELECT *, count(*) AS copies
    FROM (SELECT *, 'INSERT' AS operation FROM (FROM new EXCEPT ALL FROM old)
        UNION ALL SELECT *, 'DELETE' FROM (FROM old EXCEPT ALL FROM new))
    GROUP BY ALL"""

CLIMATE_HOT_DAYS_SQL = """
    SELECT * FROM climate_archive
    WHERE temperature_c > 30 AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"""

CLIMATE_MONTHLY_BY_REGION_SQL = """
    SELECT coalesce(region, 'Unknown') AS region, date_trunc('month', date)::DATE AS month_start,
        count(*) AS readings, count(DISTINCT station_id) AS stations,
        avg(temperature_c) AS mean_temperature_c, min(temperature_c) AS min_temperature_c,
        max(temperature_c) AS max_temperature_c, sum(precipitation_mm) AS total_precipitation_mm
    FROM (SELECT DISTINCT * FROM climate_archive WHERE date IS NOT NULL)
    LEFT JOIN (SELECT cca3, min(region) AS region FROM country_feed GROUP BY cca3) ON cca3 = country
    GROUP BY 1, 2"""

CLIMATE_STATION_MONTHS_SQL = """
    SELECT TIMESTAMPTZ '2025-11-01 02:00:00+00' AS extracted_at, station_id,
        date_trunc('month', date)::DATE AS month_start, count(DISTINCT date) AS days,
        min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
        count(DISTINCT date) FILTER (precipitation_mm >= 1) AS wet_days
    FROM climate_archive WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""

STATION_DATE_GAPS_SQL = """
    SELECT station_id, date + 1 AS gap_start, following - 1 AS gap_end,
        (following - date - 1)::INT AS missing_days
    FROM (SELECT *, lead(date) OVER (PARTITION BY station_id ORDER BY date) AS following
        FROM (SELECT station_id, date FROM climate_archive
            UNION SELECT station_id, date FROM station_readings WHERE status_code = 200)
        WHERE station_id IS NOT NULL AND date IS NOT NULL)
    WHERE following > date + 1"""
