"""What the countries queries return, restated in plain DuckDB SQL. The tests compare the two."""

_SOURCES_AND_DEFAULTS = {
    "country_name": ("name.common", "'Unknown'"),
    "official_name": ("name.official", "'Unknown'"),
    "population": ("population", "0"),
    "area_km2": ("area", "0"),
    "region": ("region", "'Unknown'"),
    "subregion": ("subregion", "'Unknown'"),
    "capital": ("capital[1]", "'Unknown'"),
    "latitude": ("latlng[1]", "0"),
    "longitude": ("latlng[2]", "0"),
}
_COALESCED_COLUMNS = ", ".join(
    f"coalesce({source}, {default}) AS {name}"
    for name, (source, default) in _SOURCES_AND_DEFAULTS.items()
)
_COUNTRIES = f"(SELECT cca3 AS country_code, {_COALESCED_COLUMNS} FROM country_feed WHERE cca3 IS NOT NULL)"

COUNTRIES_EXTRACT_PUBLISH_SQL = f"""
    SELECT TIMESTAMPTZ '2025-11-01 02:00:00+00' AS extracted_at, 2025 AS year, 11 AS month, *
    FROM {_COUNTRIES}"""

POPULATION_BY_REGION_SQL = f"""
    SELECT region, count(*) AS country_count, sum(population)::BIGINT AS total_pop
    FROM {_COUNTRIES} GROUP BY region ORDER BY total_pop DESC"""

COUNTRIES_POPULATION_ORDER_SQL = f"""
    SELECT country_code, country_name, population, rank() OVER (ORDER BY population DESC) AS place
    FROM {_COUNTRIES} ORDER BY population DESC"""

COUNTRIES_DEFAULT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, count(*) AS row_count,
        count(*) FILTER ({source} IS NULL) AS defaulted,
        count(*) FILTER ({source} = {default}) AS genuine
    FROM country_feed WHERE cca3 IS NOT NULL"""
    for name, (source, default) in _SOURCES_AND_DEFAULTS.items()
)
