"""Test column expressions for numbers, timestamps, JSON documents and geometry."""

import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import lit, parse_json

from gleanery.functions.documents import (
    is_object,
    json_type,
    record_type,
    get_field_text,
)
from gleanery.functions.geometry import extent, geojson_or_point, shape_from_variant
from gleanery.functions.numbers import (
    finite_number,
    millionths,
    plain_decimal,
    whole_number,
)
from gleanery.functions.rows import fingerprint
from gleanery.functions.times import end_of_utc_day, utc_date, utc_text
from tests.support import evaluate, make_df, utc


def assert_maps(spark, sql_type, build_expr, cases: dict):
    assert dict(zip(cases, evaluate(spark, sql_type, list(cases), build_expr))) == cases


def test_finite_number_parses_only_finite_decimals(spark):
    valid = {" 12.5 ": 12.5, "+12.50": 12.5, "1.25e+01": 12.5, "-.5": -0.5, "7.": 7.0}
    invalid = [
        None,
        "",
        "12,5",
        "54.5F",
        "1d",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1\n",
    ]
    assert_maps(spark, "string", finite_number, valid | dict.fromkeys(invalid))


def test_whole_number_parses_only_64_bit_integers(spark):
    valid = {"-7": -7, " 1 ": 1, str(2**63 - 1): 2**63 - 1}
    invalid = [None, "", "1.5", "1e3", "draft-12", str(2**63)]
    assert_maps(spark, "string", whole_number, valid | dict.fromkeys(invalid))


def test_plain_decimal_round_trips_exactly(spark):
    rng = random.Random(0)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 12) for _ in range(500)]
    values += [0.0, 1e-3, 1e-4, 1e7, math.nextafter(1e7, 0), 0.1 + 0.2, 5e-324, 1.7e308]
    formatted = evaluate(spark, "double", values, plain_decimal)
    assert [float(text) for text in formatted] == values
    assert set("".join(formatted)) <= set("-.0123456789")


def test_millionths_ignores_floating_point_error(spark):
    cases = {20.165689999999998: 20165690, 20.16569: 20165690, -1e-9: 0, None: None}
    assert_maps(spark, "double", millionths, cases)


def test_utc_functions_ignore_session_time_zone(spark):
    before_midnight = utc(1969, 12, 31, 23, 59, 59, 999999)
    after_midnight = utc(2025, 11, 2, 0, 30)
    assert_maps(
        spark,
        "timestamp",
        utc_date,
        {
            before_midnight: before_midnight.date(),
            after_midnight: after_midnight.date(),
        },
    )
    formatted = {
        before_midnight: "1969-12-31 23:59:59",
        after_midnight: "2025-11-02 00:30:00",
    }
    assert_maps(spark, "timestamp", utc_text, formatted)
    assert_maps(
        spark, "date", end_of_utc_day, {date(1969, 12, 31): before_midnight, None: None}
    )


def test_detects_json_value_types(spark):
    cases = {
        **{
            "{}": "object",
            "[{}]": "array",
            '"1"': "string",
            "true": "boolean",
            "null": "null",
        },
        **dict.fromkeys(["1", "1.5", "1e400", "9" * 50], "number"),
    }
    assert_maps(spark, "string", lambda text: json_type(parse_json(text)), cases)
    is_object_cases = {text: type_name == "object" for text, type_name in cases.items()}
    assert_maps(
        spark, "string", lambda text: is_object(parse_json(text)), is_object_cases
    )


def test_get_field_text_extracts_nested_field(spark):
    cases = {'{"a":{"b":1}}': "1", '{"a":{"b":"1"}}': "1", '{"a":{"b":"\\u00e9"}}': "é"}
    cases |= dict.fromkeys(['{"a":{"b":null}}', '{"a":{"B":1}}', '{"a":3}', "[]"])
    assert_maps(
        spark, "string", lambda text: get_field_text(parse_json(text), "a.b"), cases
    )


def test_record_type_nests_paths():
    schema_ddl = record_type({"a.b": "string", "c": "variant", "a.d": "int"})
    assert schema_ddl == "struct<`a`:struct<`b`:string, `d`:int>, `c`:variant>"


@pytest.mark.parametrize(
    ("kind", "coordinates", "expected"),
    [
        ("Point", "[10.5,20.25,7]", [1, 10.5, 10.5, 20.25, 20.25]),
        ("LineString", "[[1,2],[-3,4]]", [2, -3, 1, 2, 4]),
        ("Polygon", "[[[0,0],[1,1],[0,0]],[[9,-9]]]", [4, 0, 9, -9, 1]),
        ("MultiPolygon", "[[[[0,0],[1,1]]],[],[[[5,5],[6,7]]]]", [4, 0, 6, 0, 7]),
        ("Polygon", "[[]]", [0, None, None, None, None]),
        ("Point", "[]", [0, None, None, None, None]),
        ("Polygon", "null", [0, None, None, None, None]),
    ],
)
def test_extent_spans_all_positions(spark, kind, coordinates, expected):
    geojson = f'{{"type":"{kind}","coordinates":{coordinates}}}'
    (actual,) = evaluate(
        spark,
        "string",
        [geojson],
        lambda text: extent(shape_from_variant(parse_json(text))),
    )
    assert list(actual.values()) == expected


def test_missing_geometry_falls_back_to_point(spark):
    polygon = '{"type":"Polygon","coordinates":[[[1.5,2]]]}'
    point = '{"type":"Point","coordinates":[10.02,20.01]}'

    def make_resolver(latitude):
        return lambda text: geojson_or_point(
            parse_json(text), lit(10.02), lit(latitude)
        )

    assert_maps(
        spark,
        "string",
        make_resolver(20.01),
        {polygon: polygon, "null": point, None: point},
    )
    assert_maps(spark, "string", make_resolver(None), {polygon: polygon, None: None})


def test_fingerprints_match_only_for_equal_rows(spark):
    rows = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        (None,) * 3,
    ]
    df = make_df(spark, "x string, y string, z double", rows)
    assert df.select(fingerprint(df, df.columns)).distinct().count() == 4
