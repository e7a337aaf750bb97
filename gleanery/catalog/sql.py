"""What the catalog queries return, restated in plain DuckDB SQL. The tests compare the two."""

from gleanery.climate.sql import CLEAN_READINGS
from gleanery.listings.sql import CURRENT_LISTINGS, HITS

_NOW = "TIMESTAMPTZ '2025-11-01 02:00:00+00'"

_REGISTRY_WITH_METRICS = """(
    SELECT r.*, coalesce(records, 0)::BIGINT AS records, coalesce(bytes, 0)::BIGINT AS bytes,
        coalesce(snapshots, 0) AS snapshots, last_updated
    FROM dataset_registry r
    LEFT JOIN (SELECT dataset_id AS id, sum(record_count) AS records, sum(size_bytes) AS bytes
        FROM data_files WHERE removed_snapshot_id IS NULL GROUP BY ALL) USING (id)
    LEFT JOIN (SELECT dataset_id AS id, count(*) AS snapshots, max(created_at) AS last_updated
        FROM snapshot_log GROUP BY ALL) USING (id))"""

DATASETS_RUN_SUMMARY_SQL = f"""
    SELECT dataset_id, 'Export Complete' AS status, dataset_name, dataset_id AS location,
        records AS staged_records, records AS total_records, {_NOW} AS extracted_at
    FROM (SELECT 'listings' AS dataset_id, 'Property listings' AS dataset_name, count(*) AS records
            FROM (SELECT DISTINCT id FROM {HITS})
        UNION ALL SELECT 'countries', 'Countries and their population', count(cca3)
            FROM country_feed
        UNION ALL SELECT 'climate', 'Daily weather readings', count(*) FROM {CLEAN_READINGS})"""

DATASET_VOLUME_CHECK_SQL = f"""
    SELECT id AS dataset_id, records, bytes / 1000000 AS size_mb,
        CASE WHEN expected_records > 0 THEN records / expected_records END AS record_ratio,
        CASE WHEN expected_file_size_mb > 0 THEN size_mb / expected_file_size_mb END AS size_ratio,
        records = 0 AS is_empty
    FROM {_REGISTRY_WITH_METRICS}"""

DATASET_FRESHNESS_CHECK_SQL = f"""
    SELECT id AS dataset_id, last_updated,
        (epoch_us({_NOW}) - epoch_us(last_updated)) / 3600000000 AS age_hours,
        coalesce(freshness_hours, 720) AS limit_hours,
        CASE WHEN snapshots = 0 THEN 'never' WHEN age_hours > limit_hours THEN 'stale'
            ELSE 'fresh' END AS state
    FROM {_REGISTRY_WITH_METRICS}"""

PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset_id, {first}::VARCHAR AS key_1, {second}::VARCHAR AS key_2,
        if({incomplete}, 'null_key', 'repeated_key') AS problem,
        sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
    GROUP BY 1, 2, 3, 4 HAVING problem = 'null_key' OR row_count > 1"""
    for dataset, table, first, second, incomplete in (
        (
            "climate",
            "climate_archive",
            "station_id",
            "date",
            "station_id IS NULL OR date IS NULL",
        ),
        ("countries", "country_feed", "cca3", "NULL", "cca3 IS NULL"),
        (
            "listings",
            "listing_history",
            "id",
            "strftime(make_timestamp(epoch_us(extracted_at)), '%Y-%m-%d %H:%M:%S')",
            "id IS NULL",
        ),
    )
)

_AGE_HOURS = f"(epoch_us({_NOW}) - epoch_us(max(extracted_at))) / 3600000000"

# For inputs that have their declared columns and types.
PUBLISHED_DATASET_AUDIT_SQL = f"""
    SELECT 'listings' AS dataset_id, 'outside_coverage' AS "check", count(*)::DOUBLE AS observed,
        0::DOUBLE AS expected, count(*) = 0 AS passed
    FROM {CURRENT_LISTINGS} LEFT JOIN coverage_boxes USING (country)
    WHERE latitude NOT BETWEEN coalesce(min_lat, -90) AND coalesce(max_lat, 90)
        OR longitude NOT BETWEEN coalesce(min_lon, -180) AND coalesce(max_lon, 180)
    UNION ALL SELECT 'climate', 'records', count(*), NULL, count(*) > 0 FROM climate_archive
    UNION ALL SELECT 'listings', 'records', sizes[1], sizes[2], 2 * sizes[1] > coalesce(sizes[2], 0)
    FROM (SELECT coalesce(list(size ORDER BY extracted_at DESC), [0]) AS sizes
        FROM (SELECT extracted_at, count(*) AS size
            FROM listing_history GROUP BY ALL))""" + "".join(
    f"""
    UNION ALL SELECT '{dataset}', unnest(['absent_columns', 'mistyped_columns', 'unfit_values']),
        0, 0, true
    UNION ALL SELECT '{dataset}', 'age_hours', {_AGE_HOURS}, 720, ({_AGE_HOURS} <= 720) IS TRUE FROM {table}
    UNION ALL SELECT '{dataset}', 'null_keys', count(*), 0, count(*) = 0
        FROM (SELECT DISTINCT {keys} FROM {table} WHERE {incomplete})
    UNION ALL SELECT '{dataset}', 'repeated_keys', count(*), 0, count(*) = 0
        FROM (SELECT {keys} FROM {table} WHERE NOT ({incomplete})
            GROUP BY {keys} HAVING count(*) > 1)"""
    for dataset, table, keys, incomplete in (
        (
            "climate",
            "climate_archive",
            "station_id, date",
            "station_id IS NULL OR date IS NULL",
        ),
        ("listings", CURRENT_LISTINGS, "id", "id IS NULL"),
    )
)

DATASET_MISSED_RUNS_SQL = """
    WITH schedules AS (
        SELECT id AS dataset_id, coalesce(schedule.frequency, 'monthly') AS frequency,
            coalesce(schedule.day, 1) AS chosen, coalesce(schedule.time, '02:00') AS time_of_day,
            (SELECT min(created_at) FROM snapshot_log WHERE dataset_id = id) AS began
        FROM dataset_registry),
    due AS (
        SELECT *, day::TIMESTAMPTZ + to_hours(TRY_CAST(split_part(time_of_day, ':', 1) AS INT))
            AS due_at
        FROM (SELECT *, unnest(generate_series(began::DATE, DATE '2025-10-31', INTERVAL 1 DAY))
            AS day FROM schedules)
        WHERE regexp_full_match(time_of_day, '([01]?[0-9]|2[0-3]):[0-5][0-9]') AND due_at > began
            AND (frequency IN ('hourly', 'daily')
                OR frequency = 'weekly' AND isodow(day) - 1 = chosen
                OR frequency = 'monthly' AND day(day) = chosen))
    SELECT dataset_id, due_at, max(created_at) FILTER (created_at < due_at) AS last_published_at,
        min(created_at) FILTER (created_at > due_at) AS next_published_at
    FROM due JOIN snapshot_log USING (dataset_id)
    GROUP BY ALL HAVING NOT bool_or(created_at >= due_at AND created_at::DATE = day)"""

REGISTRY_INDEX_PUBLISH_SQL = f"""
    SELECT id, name, category, coalesce(len(tags), 0)::INT AS tag_count, records,
        ceil(bytes / 1000000)::BIGINT AS file_size_mb, snapshots,
        make_timestamp(epoch_us(last_updated))::DATE AS updated
    FROM {_REGISTRY_WITH_METRICS}"""

REGISTRY_KEYWORD_SEARCH_SQL = """
    SELECT term, id, name, contains(lower(name), term) IS TRUE AS in_name,
        contains(lower(description), term) IS TRUE AS in_description,
        (len(list_filter(tags, lambda tag: contains(lower(tag), term))) > 0) IS TRUE AS in_tags
    FROM (SELECT *, unnest(['real estate', 'temperature']) AS term FROM dataset_registry)
    WHERE in_name OR in_description OR in_tags"""

REGISTRY_FACET_FILTER_SQL = " UNION ALL ".join(
    f"SELECT '{facet}' AS facet, id, name, category FROM dataset_registry WHERE {condition}"
    for facet, condition in {
        "category": "category = 'climate'",
        "geography": "list_contains(geography, 'XAR')",
        "both": "category = 'climate' AND list_contains(geography, 'XAR')",
    }.items()
)

REGISTRY_CATEGORY_STATS_SQL = """
    SELECT grouping(category) = 1 AS is_total, category, count(*) AS datasets,
        coalesce(sum(metrics.records), 0)::BIGINT AS total_records
    FROM dataset_registry GROUP BY ROLLUP (category)"""

REGISTRY_TOP_TAGS_SQL = """
    SELECT category,
        (row_number() OVER (PARTITION BY category ORDER BY count(DISTINCT id) DESC, tag))::INT
            AS place,
        tag, count(DISTINCT id) AS datasets
    FROM (SELECT id, category, lower(trim(unnest(tags), ' ')) AS tag FROM dataset_registry)
    WHERE tag <> '' GROUP BY category, tag QUALIFY place <= 10"""

VERSION_REQUEST_RESOLVE_SQL = """
    WITH parsed AS (
        SELECT DISTINCT *, string_split(dataset_ref, '@')[1] AS dataset_id,
            CASE WHEN snapshot_id IS NULL AND as_of IS NULL AND contains(dataset_ref, '@')
                THEN substr(dataset_ref, instr(dataset_ref, '@') + 1) END AS tag,
            CASE WHEN regexp_full_match(tag, '[0-9]{8}')
                THEN TRY_CAST(concat_ws('-', tag[1:4], tag[5:6], tag[7:8]) AS DATE) END AS day
        FROM version_requests)
    SELECT request_id, r.dataset_id,
        CASE WHEN (r.dataset_id IN (SELECT dataset_id FROM snapshot_log)) IS NOT TRUE
                THEN 'unknown_dataset'
            WHEN tag IS NOT NULL AND day IS NULL THEN 'bad_tag'
            WHEN s.snapshot_id IS NULL THEN 'no_version' ELSE 'ok' END AS outcome,
        s.snapshot_id AS resolved_snapshot_id, s.created_at
    FROM parsed r LEFT JOIN snapshot_log s
        ON s.dataset_id = r.dataset_id AND s.created_at <= r.requested_at AND CASE
            WHEN r.snapshot_id IS NOT NULL THEN s.snapshot_id = r.snapshot_id
            WHEN as_of IS NOT NULL THEN s.created_at <= as_of
            WHEN tag IS NOT NULL THEN make_timestamp(epoch_us(s.created_at))::DATE <= day
            ELSE true END
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY s.created_at DESC, s.snapshot_id DESC) = 1"""

SNAPSHOT_GROWTH_SQL = """
    SELECT *,
        records - lag(records) OVER (PARTITION BY dataset_id ORDER BY snapshot_id) AS record_change
    FROM (SELECT snapshot_id, s.dataset_id, count(file_path) AS files,
            coalesce(sum(record_count), 0)::BIGINT AS records,
            coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
        FROM snapshot_log s LEFT JOIN data_files f ON f.dataset_id = s.dataset_id
            AND added_snapshot_id <= snapshot_id
            AND (removed_snapshot_id <= snapshot_id) IS NOT TRUE
        GROUP BY ALL)"""

EXPIRED_DATA_FILES_SQL = """
    WITH kept AS (
        SELECT dataset_id, snapshot_id
        FROM snapshot_log LEFT JOIN dataset_registry ON id = dataset_id
        QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY snapshot_id DESC)
            <= greatest(coalesce(retention_snapshots, 12), 1))
    SELECT dataset_id, file_path, max(size_bytes) AS size_bytes,
        max(removed_snapshot_id) AS removed_snapshot_id
    FROM (SELECT *, removed_snapshot_id IS NULL OR EXISTS (
            FROM kept k WHERE k.dataset_id = f.dataset_id AND snapshot_id >= added_snapshot_id
                AND snapshot_id < removed_snapshot_id) AS needed
        FROM data_files f WHERE dataset_id IN (SELECT dataset_id FROM kept))
    GROUP BY dataset_id, file_path HAVING NOT bool_or(needed)"""

SNAPSHOT_LINEAGE_SQL = """
    WITH RECURSIVE nodes AS (
        SELECT c.snapshot_id, c.dataset_id, p.snapshot_id AS parent
        FROM snapshot_log c LEFT JOIN snapshot_log p ON p.snapshot_id = c.parent_snapshot_id
            AND p.dataset_id = c.dataset_id AND p.snapshot_id < c.snapshot_id),
    descent AS (
        SELECT snapshot_id, dataset_id, snapshot_id AS root_snapshot_id, 0::BIGINT AS depth
        FROM nodes WHERE parent IS NULL
        UNION ALL
        SELECT n.snapshot_id, n.dataset_id, root_snapshot_id, depth + 1
        FROM descent d JOIN nodes n ON n.parent = d.snapshot_id),
    line(id) AS (
        SELECT max(snapshot_id) FROM nodes GROUP BY dataset_id
        UNION ALL SELECT parent FROM line JOIN nodes ON snapshot_id = id WHERE parent IS NOT NULL)
    SELECT *, snapshot_id IN (FROM line) AS on_current_line FROM descent"""
