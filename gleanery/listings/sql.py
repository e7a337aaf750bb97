"""What the listings queries return, restated in plain DuckDB SQL. The tests compare the two."""

from gleanery.functions.sql import parse_double_sql, parse_bigint_sql

# DuckDB takes a comma before a closing bracket for valid JSON, so that is looked for separately.
_BODY_WITHOUT_STRINGS = r"""regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g')"""
_IS_VALID_JSON = (
    rf"json_valid(body) AND NOT regexp_matches({_BODY_WITHOUT_STRINGS}, ',\s*[\]}}]')"
)


def _parse_responses_sql(table: str) -> str:
    return f"""(
        SELECT *, CASE WHEN status = 200 AND {_IS_VALID_JSON} THEN
            CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
        FROM {table})"""


def _unnest_items_sql(table: str) -> str:
    return f"""(
        SELECT * EXCLUDE (items, status, body),
            generate_subscripts(items, 1)::INT - 1 AS position, unnest(items) AS e
        FROM {_parse_responses_sql(table)})"""


def _json_text_sql(path: str) -> str:
    return f"json_extract_string(e, '$.{path}')"


def _axis_coordinates_sql(document: str, root: str, axis: int) -> str:
    """One coordinate of all the positions of a geometry, as a list."""
    nesting = {
        "Point": 0,
        "MultiPoint": 1,
        "LineString": 1,
        "MultiLineString": 2,
        "Polygon": 2,
    }
    cases = " ".join(
        f"WHEN '{kind}' THEN "
        f"json_extract_string({document}, '{root}.coordinates{'[*]' * depth}[{axis}]')"
        for kind, depth in {**nesting, "MultiPolygon": 3}.items()
        if depth
    )
    return f"""list_filter((CASE json_extract_string({document}, '{root}.type')
        WHEN 'Point' THEN [json_extract_string({document}, '{root}.coordinates[{axis}]')]
        {cases} END)::DOUBLE[], lambda v: v IS NOT NULL)"""


def _microdegree_edges_sql(prefix: str = "") -> str:
    edges = {"west": "tl_long", "north": "tl_lat", "east": "br_long", "south": "br_lat"}
    return ", ".join(
        f"round({prefix}{e} * 1e6)::BIGINT AS {side}_e6" for side, e in edges.items()
    )


_TILE_KEY = "west_e6, north_e6, east_e6, south_e6"
_NUMBER_PATHS = ("lat", "long", "min_price.value", "max_price.value")
_TEXT_PATHS = ("name", "nameAr", "developer.name", "currency.code", "status")
_CONTENT_COLUMNS = """country name name_ar latitude longitude geometry area_name developer_name min_price
    max_price currency status""".split()

HITS = f"""(
    SELECT *, {parse_bigint_sql(_json_text_sql("id"))} AS id, {_json_text_sql("name")} AS name,
        {_json_text_sql("nameAr")} AS name_ar, {parse_double_sql(_json_text_sql("lat"))} AS latitude,
        {parse_double_sql(_json_text_sql("long"))} AS longitude,
        {_json_text_sql("developer.name")} AS developer_name,
        {parse_double_sql(_json_text_sql("min_price.value"))} AS min_price,
        {parse_double_sql(_json_text_sql("max_price.value"))} AS max_price,
        {_json_text_sql("currency.code")} AS currency, {_json_text_sql("status")} AS status,
        CASE WHEN {_json_text_sql("geometry")} IS NOT NULL THEN 'shape'
            WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'coordinates'
            ELSE 'none' END AS origin,
        CASE origin WHEN 'shape' THEN {_json_text_sql("geometry.type")}
            WHEN 'coordinates' THEN 'Point' END AS geometry_type
    FROM {_unnest_items_sql("tile_responses")})"""

_AREAS = f"""(
    SELECT response_id, position, country, {_json_text_sql("id")} AS area_id, {_json_text_sql("name")} AS area_name,
        {_json_text_sql("geometry.type")} AS geometry_type, list_min(xs) AS min_lon, list_max(xs) AS max_lon,
        list_min(ys) AS min_lat, list_max(ys) AS max_lat
    FROM (SELECT *, {_axis_coordinates_sql("e", "$.geometry", 0)} AS xs, {_axis_coordinates_sql("e", "$.geometry", 1)} AS ys
        FROM {_unnest_items_sql("area_responses")}))"""

_TILES = f"""(
    SELECT response_id, position, col_idx, row_idx, country, area_name,
        min_lon + col_idx * 0.03 AS tl_long, max_lat - row_idx * 0.03 AS tl_lat,
        least(min_lon + (col_idx + 1) * 0.03, max_lon) AS br_long,
        greatest(max_lat - (row_idx + 1) * 0.03, min_lat) AS br_lat
    FROM (SELECT *, unnest(range(ceil((max_lat - min_lat) / 0.03)::INT))::INT AS row_idx
        FROM (SELECT *, unnest(range(ceil((max_lon - min_lon) / 0.03)::INT))::INT AS col_idx
            FROM {_AREAS})))"""

CURRENT_LISTINGS = """(
    SELECT * FROM listing_history
    WHERE extracted_at = (SELECT max(extracted_at) FROM listing_history))"""

_VERSIONS = """(
    SELECT extracted_at, row_number() OVER w AS version, lead(extracted_at) OVER w AS next_at,
        count(*) AS row_count
    FROM listing_history GROUP BY extracted_at WINDOW w AS (ORDER BY extracted_at))"""

_VERSIONED_LISTINGS = f"""(
    SELECT DISTINCT h.*, version, next_at
    FROM listing_history h JOIN {_VERSIONS} USING (extracted_at) WHERE id IS NOT NULL)"""


def _any_differs_sql(columns: list[str]) -> str:
    return " OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in columns)


def _change_operation_sql(columns: list[str]) -> str:
    return f"""CASE WHEN o.id IS NULL THEN 'INSERT' WHEN n.id IS NULL THEN 'DELETE'
        WHEN {_any_differs_sql(columns)} THEN 'UPDATE' END"""


_CHANGES = f"""(
    SELECT coalesce(n.id, o.id) AS id, coalesce(n.version, o.version + 1) AS snapshot_id,
        coalesce(n.extracted_at, o.next_at) AS extracted_at, {_change_operation_sql(_CONTENT_COLUMNS)} AS operation,
        n.min_price, n.status
    FROM (FROM {_VERSIONED_LISTINGS} WHERE next_at IS NOT NULL) o
    FULL JOIN {_VERSIONED_LISTINGS} n ON n.id = o.id AND n.version = o.version + 1
    WHERE operation IS NOT NULL)"""

AREA_BOUNDS_SQL = f"SELECT * EXCLUDE (country) FROM {_AREAS}"

AREA_TILE_GRID_SQL = f"SELECT * EXCLUDE (country) FROM {_TILES}"

LISTINGS_CRAWL_PUBLISH_SQL = f"""
    WITH answers AS (
        SELECT {_microdegree_edges_sql()}, max(response_id) AS answer_id FROM tile_responses GROUP BY ALL)
    SELECT TIMESTAMPTZ '2025-11-01 02:00:00+00' AS extracted_at, 2025 AS year, 11 AS month,
        t.country, id, name, name_ar, latitude, longitude, geometry_type, t.area_name,
        developer_name, min_price, max_price, currency, status
    FROM (SELECT country, area_name, {_microdegree_edges_sql()} FROM {_TILES}) t
    JOIN answers USING ({_TILE_KEY}) JOIN {HITS} h ON h.response_id = answer_id
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY t.area_name NULLS LAST, answer_id, position, t.country) = 1"""

LISTINGS_CRAWL_RESUME_SQL = f"""
    SELECT {_TILE_KEY}, count(response_id) AS tries,
        first(status ORDER BY response_id DESC) AS last_status
    FROM (SELECT DISTINCT {_microdegree_edges_sql()} FROM {_TILES})
    LEFT JOIN (SELECT *, {_microdegree_edges_sql()} FROM {_parse_responses_sql("tile_responses")}) USING ({_TILE_KEY})
    GROUP BY ALL HAVING count(items) = 0"""

LISTINGS_MONTHLY_REFRESH_SQL = f"""
    SELECT coalesce(n.id, o.id) AS id,
        {_change_operation_sql([name for name in _CONTENT_COLUMNS if name != "geometry"])} AS operation,
        o.min_price AS old_min_price, n.min_price AS new_min_price,
        o.status AS old_status, n.status AS new_status
    FROM (SELECT DISTINCT * FROM {CURRENT_LISTINGS} WHERE id IS NOT NULL) o
    FULL JOIN (FROM {HITS} WHERE id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY area_name NULLS LAST, response_id, position) = 1) n ON n.id = o.id
    WHERE operation IS NOT NULL"""

_UNREADABLE_BY_PATH = {
    path: f"({_json_text_sql(path)} IS NOT NULL AND {column} IS NULL)"
    for path, column in zip(
        ("id", *_NUMBER_PATHS),
        ("id", "latitude", "longitude", "min_price", "max_price"),
    )
}
_ANY_UNREADABLE = " OR ".join(_UNREADABLE_BY_PATH.values())

_SORTED_GEOMETRY = """json_merge_patch('{}', json_object(
    'coordinates', e->'$.geometry.coordinates', 'type', e->'$.geometry.type'))::VARCHAR"""

CRAWL_QUARANTINE_LIST_SQL = f"WITH hits AS {HITS}" + " UNION ALL ".join(
    [
        f"""
    SELECT '{search}' AS search, response_id, country, {area} AS area_name, status,
        NULL::INT AS position,
        CASE WHEN status IS DISTINCT FROM 200 THEN 'failed_status'
            WHEN body IS NULL THEN 'missing_body' ELSE 'malformed_body' END AS reason,
        NULL::VARCHAR AS field, body AS content
    FROM {_parse_responses_sql(table)} WHERE items IS NULL
    UNION ALL SELECT '{search}', response_id, country, {area}, 200, position,
        'unreadable_geometry', 'geometry', {_SORTED_GEOMETRY}
    FROM {_unnest_items_sql(table)}
    WHERE {_json_text_sql("geometry")} IS NOT NULL AND coalesce(len({_axis_coordinates_sql("e", "$.geometry", 1)}), 0) = 0"""
        for search, table, area in (
            ("areas", "area_responses", "NULL::VARCHAR"),
            ("tiles", "tile_responses", "area_name"),
        )
    ]
    + [
        f"""
    SELECT 'tiles', response_id, country, area_name, 200, position, 'unreadable_value', '{path}',
        {_json_text_sql(path)} FROM hits WHERE {condition}"""
        for path, condition in _UNREADABLE_BY_PATH.items()
    ]
)

LISTINGS_STRICT_PUBLISH_SQL = f"""
    WITH hits AS {HITS}, runs AS (
        SELECT country, count(*) FILTER (status = 200 AND body IS NOT NULL AND (items IS NULL
            OR response_id IN (SELECT response_id FROM hits WHERE {_ANY_UNREADABLE}))) AS bad_responses
        FROM {_parse_responses_sql("tile_responses")} GROUP BY country)
    SELECT country, if(bad_responses > 0, 'failed', 'published') AS outcome, bad_responses,
        if(bad_responses > 0,
            (SELECT count(*) FROM {CURRENT_LISTINGS} c WHERE c.country = r.country),
            (SELECT count(*) FROM (SELECT DISTINCT id FROM hits h WHERE h.country = r.country))
        ) AS current_rows
    FROM runs r"""

JSON_FILES_INFERRED_SCAN_SQL = f"""
    SELECT {_json_text_sql("id")} AS id, name, name_ar, developer_name, currency, status,
        CASE {_json_text_sql("featured")} WHEN 'true' THEN true WHEN 'false' THEN false END AS featured,
        {_json_text_sql("amenities[0]")} AS first_amenity
    FROM {HITS} WHERE json_type(e) = 'OBJECT'"""

JSON_MEMBER_PROFILE_SQL = f"""
    WITH RECURSIVE walk(response_id, path, node) AS (
        SELECT response_id, NULL::VARCHAR, e FROM {_unnest_items_sql("tile_responses")}
        UNION ALL
        SELECT response_id, concat_ws('.', path, unnest(json_keys(node))),
            unnest(json_extract(node, '$.*'))
        FROM walk WHERE json_type(node) = 'OBJECT')
    SELECT path,
        CASE coalesce(json_type(node), 'NULL') WHEN 'VARCHAR' THEN 'string'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
        count(*) AS occurrences, count(DISTINCT response_id) AS responses
    FROM walk WHERE path IS NOT NULL GROUP BY ALL"""

LISTING_GEOMETRY_RESOLVE_SQL = f"""
    SELECT response_id, position, origin, geometry_type, coalesce(len(xs), 0)::INT AS points,
        list_min(xs) AS xmin, list_min(ys) AS ymin, list_max(xs) AS xmax, list_max(ys) AS ymax
    FROM (SELECT *,
            if(origin = 'coordinates', [longitude], {_axis_coordinates_sql("e", "$.geometry", 0)}) AS xs,
            if(origin = 'coordinates', [latitude], {_axis_coordinates_sql("e", "$.geometry", 1)}) AS ys
        FROM {HITS})"""

_FIELD_RULES = {
    "id": f"{parse_bigint_sql(_json_text_sql('id'))} IS NOT NULL",
    **{
        path: f"{parse_double_sql(_json_text_sql(path))} IS NOT NULL"
        for path in _NUMBER_PATHS
    },
    **{path: f"json_type(e, '$.{path}') = 'VARCHAR'" for path in _TEXT_PATHS},
    "geometry": f"{_json_text_sql('geometry.type')} IN ('Point', 'Polygon', 'MultiPolygon')",
}

LISTING_SCHEMA_CHECK_SQL = f"WITH listings AS {_unnest_items_sql('tile_responses')} " + " UNION ALL ".join(
    f"""SELECT country, '{path}' AS field, count(*) AS elements,
        count(*) FILTER ({_json_text_sql(path)} IS NULL) AS missing,
        count(*) FILTER ({_json_text_sql(path)} IS NOT NULL AND ({rule}) IS NOT TRUE) AS unfit
    FROM listings GROUP BY country""" for path, rule in _FIELD_RULES.items()
)

CRAWL_LOSS_REPORT_SQL = f"""
    SELECT country, area_name, count(*) AS requests,
        count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
        count(*) FILTER (status = 200 AND items IS NULL) AS malformed,
        count(DISTINCT tile) AS tiles,
        count(DISTINCT tile) - count(DISTINCT tile) FILTER (items IS NOT NULL) AS lost_tiles,
        coalesce(sum(len(items)), 0)::BIGINT AS elements
    FROM (SELECT *, [tl_long, tl_lat, br_long, br_lat] AS tile FROM {_parse_responses_sql("tile_responses")})
    GROUP BY ALL"""

LISTING_OVERLAP_REPORT_SQL = f"""
    SELECT id, count(*) AS hits, count(DISTINCT area_name) AS areas, min(area_name) AS first_area,
        max(area_name) AS last_area, count(DISTINCT status) AS statuses
    FROM {HITS} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

LISTINGS_PARTITION_SCAN_SQL = """
    SELECT area_name, count(*) AS listings FROM listing_history
    WHERE country = 'XAR' AND year = 2025 AND month = 10 GROUP BY ALL ORDER BY listings DESC"""

PARQUET_PREFIX_SCAN_SQL = """
    SELECT country, area_name, count(*) AS row_count, count(DISTINCT id) AS listings,
        count(DISTINCT extracted_at) AS versions, min(extracted_at) AS first_seen,
        max(extracted_at) AS last_seen
    FROM listing_history GROUP BY ALL"""

LISTINGS_SNAPSHOT_LIST_SQL = f"""
    SELECT version AS snapshot_id, extracted_at AS created_at,
        nullif(version - 1, 0) AS parent_snapshot_id, row_count
    FROM {_VERSIONS}"""

LISTINGS_READ_VERSION_SQL = f"""
    SELECT h.* FROM listing_history h JOIN {_VERSIONS} USING (extracted_at) WHERE version = 5"""

LISTINGS_READ_AS_OF_SQL = f"""
    WITH selectors(selector, cutoff) AS (VALUES
        ('time', TIMESTAMPTZ '2025-01-15 10:00:00+00'),
        ('tag', TIMESTAMPTZ '2025-02-01 23:59:59.999999+00'),
        ('latest', TIMESTAMPTZ 'infinity')),
    picked AS (
        SELECT selector, max(version) AS snapshot_id, max(extracted_at) AS created_at
        FROM selectors JOIN {_VERSIONS} ON extracted_at <= cutoff GROUP BY selector)
    SELECT selector, country, snapshot_id, created_at, count(*) AS row_count,
        count(DISTINCT id) AS listings
    FROM picked JOIN listing_history ON extracted_at = created_at GROUP BY ALL"""

_CHANGED_COLUMN_NAMES = ", ".join(
    f"CASE WHEN {_any_differs_sql([name])} THEN '{name}' END"
    for name in _CONTENT_COLUMNS
)

LISTINGS_SNAPSHOT_DIFF_SQL = f"""
    SELECT coalesce(n.id, o.id) AS id, {_change_operation_sql(_CONTENT_COLUMNS)} AS operation,
        CASE WHEN operation = 'UPDATE' THEN concat_ws(',', {_CHANGED_COLUMN_NAMES}) END AS changed_columns,
        o.min_price AS old_min_price, n.min_price AS new_min_price
    FROM (FROM {_VERSIONED_LISTINGS} WHERE version = 5) o
    FULL JOIN (FROM {_VERSIONED_LISTINGS} WHERE version = 10) n ON n.id = o.id
    WHERE operation IS NOT NULL"""

LISTINGS_CHANGE_FEED_SQL = f"SELECT * FROM {_CHANGES}"

LISTINGS_CHANGE_COUNTS_SQL = f"""
    SELECT snapshot_id, operation, count(*) AS changes FROM {_CHANGES} GROUP BY ALL"""

LISTINGS_RETAIN_VERSIONS_SQL = f"""
    WITH written AS (
        SELECT version, row_count AS size FROM {_VERSIONS}
        UNION ALL SELECT max(version) + 1, arg_min(row_count, version) FROM {_VERSIONS})
    SELECT version AS snapshot_id, version > max(version) OVER () - 12 AS retained,
        CASE WHEN retained THEN size END AS row_count
    FROM written"""

LISTINGS_REPLICA_SYNC_SQL = f"""
    SELECT id, country, name, l.min_price, l.status,
        max(c.extracted_at) FILTER (operation = 'INSERT') AS inserted_at,
        max(c.extracted_at) AS changed_at
    FROM {CURRENT_LISTINGS} l JOIN {_CHANGES} c USING (id) GROUP BY ALL"""

LISTING_VALIDITY_PERIODS_SQL = f"""
    SELECT id, min(extracted_at) AS valid_from, first(next_at ORDER BY version DESC) AS valid_to,
        count(*) AS versions, min_price, max_price, currency, status
    FROM (SELECT *, version - row_number() OVER (
            PARTITION BY id, min_price, max_price, currency, status ORDER BY version) AS series
        FROM {_VERSIONED_LISTINGS})
    GROUP BY id, min_price, max_price, currency, status, series"""

LISTING_PRICE_TREND_SQL = f"""
    SELECT n.extracted_at, n.country, n.currency, count(*) AS pairs,
        count(*) FILTER (n.min_price > o.min_price) AS raised,
        count(*) FILTER (n.min_price < o.min_price) AS lowered,
        avg(n.min_price / o.min_price) AS mean_ratio
    FROM {_VERSIONED_LISTINGS} o
    JOIN {_VERSIONED_LISTINGS} n ON n.id = o.id AND n.version = o.version + 1 AND n.currency = o.currency
    WHERE n.min_price > 0 AND o.min_price > 0 GROUP BY ALL"""

LISTINGS_COVERAGE_CHECK_SQL = """
    SELECT extracted_at, country, count(*) AS row_count, count(*) FILTER (NOT placed) AS unplaced,
        CASE WHEN count(min_lat) > 0 THEN count(*) FILTER (placed AND NOT inside) END AS outside,
        CASE WHEN count(min_lat) > 0 THEN count(*) FILTER (NOT inside AND mirrored) END AS swapped
    FROM (SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS placed,
            latitude BETWEEN min_lat AND max_lat
                AND longitude BETWEEN min_lon AND max_lon AS inside,
            longitude BETWEEN min_lat AND max_lat
                AND latitude BETWEEN min_lon AND max_lon AS mirrored
        FROM listing_history LEFT JOIN coverage_boxes USING (country))
    GROUP BY extracted_at, country"""

LISTINGS_PER_AREA_DEVELOPER_SQL = f"""
    SELECT country, area_name, developer_name, count(*) AS listings
    FROM {CURRENT_LISTINGS} GROUP BY ALL ORDER BY listings DESC"""

DATASET_SQL_QUERY_SQL = f"""
    SELECT developer_name, count(*) AS listings, count(DISTINCT area_name) AS areas,
        count(*) / sum(count(*)) OVER () AS share
    FROM {CURRENT_LISTINGS} WHERE year = 2025 AND developer_name IS NOT NULL
    GROUP BY developer_name QUALIFY count(*) > avg(count(*)) OVER ()"""

LISTINGS_AREA_REASSIGN_SQL = f"""
    SELECT id, c.area_name AS old_area_name, min(a.area_name) AS new_area_name,
        count(DISTINCT area_id) AS covering_areas
    FROM {CURRENT_LISTINGS} c LEFT JOIN (FROM {_AREAS} WHERE area_id IS NOT NULL) a
        ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
    WHERE id IS NOT NULL GROUP BY ALL"""

OVERLAPPING_AREA_GROUPS_SQL = f"""
    WITH RECURSIVE boxes AS (
        SELECT area_id, min(min_lon) AS x0, max(max_lon) AS x1, min(min_lat) AS y0,
            max(max_lat) AS y1
        FROM {_AREAS} WHERE area_id IS NOT NULL AND min_lon IS NOT NULL GROUP BY area_id),
    links AS (
        SELECT a.area_id AS near, b.area_id AS far FROM boxes a
        JOIN boxes b ON a.x0 <= b.x1 AND b.x0 <= a.x1 AND a.y0 <= b.y1 AND b.y0 <= a.y1),
    reach(origin, reached) AS (
        SELECT area_id, area_id FROM boxes
        UNION SELECT origin, far FROM reach JOIN links ON near = reached)
    SELECT origin AS area_id, min(reached) AS group_id, count(*) AS group_size, min(x0) AS min_lon,
        max(x1) AS max_lon, min(y0) AS min_lat, max(y1) AS max_lat
    FROM reach JOIN boxes ON area_id = reached GROUP BY origin"""

ADAPTIVE_TILE_SPLIT_SQL = f"""
    WITH RECURSIVE points AS (
        SELECT DISTINCT * FROM {CURRENT_LISTINGS}
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
    cells AS (
        SELECT level, floor(longitude / 0.03 * 2 ** level)::BIGINT AS col_idx,
            floor(latitude / 0.03 * 2 ** level)::BIGINT AS row_idx, count(*) AS listings
        FROM (SELECT *, unnest(range(7))::INT AS level FROM points) GROUP BY ALL),
    reached AS (
        FROM cells WHERE level = 0
        UNION ALL
        SELECT c.* FROM reached p JOIN cells c ON c.level = p.level + 1
            AND floor(c.col_idx / 2) = p.col_idx AND floor(c.row_idx / 2) = p.row_idx
        WHERE p.listings > 10)
    SELECT *, listings > 10 AS over_limit FROM reached WHERE listings <= 10 OR level = 6"""
