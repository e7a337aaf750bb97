"""DuckDB equivalents of the number parsers, used in the jobs' reference SQL."""


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses the string expression `expr` as a finite double, or yields NULL."""
    return f"""CASE
        WHEN regexp_full_match(trim({expr}, ' '), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
            AND isfinite(TRY_CAST({expr} AS DOUBLE))
        THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_bigint_sql(expr: str) -> str:
    """Return SQL that parses the string expression `expr` as a bigint, or yields NULL."""
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '[+-]?\\d+')
        THEN TRY_CAST({expr} AS BIGINT) END"""
