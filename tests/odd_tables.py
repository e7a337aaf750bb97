"""Generate small input tables with the edge cases that their constraints allow.

All data, including the corrupted text, is synthetic. Values are sampled from small
pools so that ties, duplicates and collisions are frequent.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import utc

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a",
    "é",
    "é",
    "حي",
    "～",
    "😀",
    'q"\\',
    "two\nlines",
]
COUNTRIES = ["XAR", "XAR", "XBE", "xar", "", " XAR", "a/b=c%41", "007", "~41", "é"]
STATIONS = [None, "", "s1", "s1", "S1", "s1 ", "s2", "s3", "s4"]
DATASETS = ["cl1", "cl1", "cl1", "CL1", "re5", "dm10", "tr2", "", "unlisted"]
MEASURES = [None, 0.0, -0.0, 1e-7, -3.25, 15.0, 15.5, 30.0, 30.125]
PRICES = [None, -1.0, 0.0, 100.0, 100.0, 250.5, 1e15]
TEMPERATURES = [
    *(None, "", " 12.5 ", "+12.50", "1.25e+01", "-.5", "7.", "31", "1e999"),
    *(
        "12,5",
        "54.5F",
        "1d",
        "NaN",
        "Infinity",
        "0x10",
        "n/a",
        "1 2",
        "12\n",
        "\t3",
        "١٢",
    ),
]
DAYS = [
    *(None, date(1899, 12, 31), date(2019, 12, 31), date(2020, 1, 1), date(2020, 1, 2)),
    *(date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 5), date(2024, 2, 29)),
    *(date(2024, 12, 31), date(2025, 1, 1)),
]
LATER_DAYS = [date(2025, 1, 2), date(2025, 3, 31), date(2025, 4, 1), date(2025, 6, 9)]
EXTRACTION_TIMES = [
    utc(2025, 3, 31, 23, 59, 59, 999999),
    utc(2025, 4, 1),
    utc(2025, 4, 1, 0, 0, 0, 1),
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"[]"',
        '{"id":1}',
        '[{"id":1}',
        "[1,]",
        "[] []",
        "[]x",
    ),
    *("[{'id':1}]", "<html>busy</html>", '[],"end_of_body":true}'),
]
RING = [[1.5, 2.0], [1.25, 2.5, 90], [-0.0, 1e-7], [1.5, 2.0]]
GEOMETRIES = [
    {"type": "Point", "coordinates": [10.5, 20.25, 7]},
    {"coordinates": [RING, [[1, 2], [0.1 + 0.2, 3], [1, 2]]], "type": "Polygon"},
    {"type": "MultiPolygon", "coordinates": [[RING], [[[5, 5], [6, 7], [5, 5]]]]},
    {"type": "Polygon", "coordinates": []},
    {"type": "Polygon", "coordinates": [[]]},
    {"type": "LineString", "coordinates": RING},
    {"type": "Point"},
    None,
]
_ABSENT = object()


class _EdgeCaseGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def some(self, values, max_size: int) -> list | None:
        return self.pick(
            None, *[self.choices(values, k=size) for size in range(max_size + 1)]
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def record(self, **pools) -> dict:
        sampled = {
            name: self.pick(_ABSENT, *pool, *pool) for name, pool in pools.items()
        }
        return {name: value for name, value in sampled.items() if value is not _ABSENT}

    def body(self, elements: list) -> str | None:
        if self.random() < 0.2:
            return self.choice(MALFORMED_BODIES)
        invalid_elements = self.pick([], [], [], [None], [5, "text"], [[{"id": 1}]])
        json_options = {
            "ensure_ascii": self.random() < 0.5,
            "indent": self.pick(None, 1),
        }
        return self.pick("", " \r\n") + json.dumps(
            invalid_elements + elements, **json_options
        )

    def response(self, index: int, bbox: tuple, elements: list) -> dict:
        return {
            "response_id": index * 7919 % 10007 - 50,
            "country": self.choice(COUNTRIES),
            "area_name": self.choice(TEXTS),
            **dict(zip(("tl_long", "tl_lat", "br_long", "br_lat"), bbox)),
            "fetched_at": utc(2025, 11, 1, 2)
            + timedelta(seconds=self.pick(-1e-6, 0, 59.9, 60)),
            "status": self.pick(*[200] * 9, None, 429, 500),
            "body": self.body(elements),
        }

    def listing(self) -> dict:
        prices = [
            None,
            3,
            {},
            {"value": 100},
            {"value": "250.5"},
            {"value": "1,250"},
            {"value": ""},
        ]
        return self.record(
            id=[
                1,
                "1",
                2,
                3,
                "4",
                5,
                6,
                -7,
                2**63 - 1,
                2**63,
                1.5,
                "draft-12",
                "",
                None,
                True,
            ],
            name=[*TEXTS, 12],
            Name=["other case"],
            nameAr=TEXTS,
            lat=[20.01, "20.01", 0, "unknown", None, 1e-7],
            long=[10.02, " 10.02 ", -0.5, "NaN", None],
            geometry=GEOMETRIES,
            developer=[
                {"name": "a"},
                {"name": None},
                {"office": {"town": {"zip": 1}}},
                "a",
                None,
            ],
            min_price=prices,
            max_price=prices,
            currency=[{"code": "QAX"}, {"code": "qax"}, [], None],
            status=["selling", "Selling", "", None],
            featured=[True, False, None],
            amenities=[[], ["pool", "gym"], [None, "gym"], None],
        )

    def crawl(self) -> dict[str, list]:
        areas, tiles, step = [], [], Decimal("0.03")
        for _ in range(40):
            west, south = self.pick(-0.03, 0.0, 0.06, 30.0, 179.9), self.pick(
                -0.02, 0.0, 0.03, 4.0
            )
            east = west + self.pick(0, 0.03, 0.07)
            north = south + self.pick(0.02, 0.03, 0.05)
            box = {"type": "Polygon", "coordinates": [[[west, south], [east, north]]]}
            geometries = [box] * 16 + [GEOMETRIES[0], GEOMETRIES[3], None]
            ids = [*range(25), "1", "x", None]
            areas.append(self.record(id=ids, name=TEXTS, geometry=geometries))
            for column in range(2):
                left, right = (west + float(step * n) for n in (column, column + 1))
                tiles.append((left, north, min(right, east), max(north - 0.03, south)))
        tile_responses = [
            self.response(n, bbox, [self.listing() for _ in range(self.randrange(4))])
            for n, bbox in enumerate(self.with_copies(tiles + [(1e-7, 1e7, -0.0, 0.0)]))
        ]
        fixed_cases = [
            ("XOK", '[{"id":1},{"id":"1"},{},{"id":null}]'),
            ("XOK", None),
            ("XNO", "[]"),
        ]
        for response_id, (country, body) in enumerate(fixed_cases, start=20_000):
            tile_responses.append(
                {
                    **tile_responses[0],
                    "response_id": response_id,
                    "country": country,
                    "status": 200,
                }
                | {"body": body}
            )
        area_responses = [
            self.response(n, (0, 0.3, 0.3, 0), self.sample(areas, 5)) for n in range(16)
        ]
        return {"area_responses": area_responses, "tile_responses": tile_responses}

    def history(self) -> list[dict]:
        pools = {
            "country": [*COUNTRIES, "XNO"],
            "name": TEXTS,
            "name_ar": TEXTS,
            "latitude": [None, 0.0, -0.0, 0.02, 0.03, 4.01, 90.0, 95.0],
            "longitude": [None, 0.0, -0.03, 0.06, 30.03, 180.0, -181.0],
            "geometry": [
                None,
                "",
                "{",
                *[json.dumps(geometry) for geometry in GEOMETRIES],
            ],
            "area_name": TEXTS,
            "developer_name": TEXTS[:4],
            "min_price": PRICES,
            "max_price": PRICES,
            "currency": [None, "QAX", "QAX", "qax"],
            "status": [None, "selling", "sold"],
        }
        run_times = [utc(2024, month, 1, 2) for month in range(6, 13)] + [
            utc(2025, 1, 15, 10)
        ]
        run_times += [
            utc(2025, 2, 1, 23, 59, 59, 999999),
            utc(2025, 2, 2),
            *EXTRACTION_TIMES,
            utc(2025, 10, 1),
        ]
        rows = []
        for listing_id in (None, -7, 2**63 - 1, *range(30)):
            state = {name: self.choice(pool) for name, pool in pools.items()}
            for run_time in run_times:
                changed_col = self.choice(list(pools))
                state = {
                    **state,
                    changed_col: self.pick(
                        state[changed_col], self.choice(pools[changed_col])
                    ),
                }
                if self.random() < 0.8:
                    run_metadata = {
                        "extracted_at": run_time,
                        "year": run_time.year,
                        "month": run_time.month,
                    }
                    rows.append({**run_metadata, "id": listing_id, **state})
        return self.with_copies(rows)

    def climate(self, num_rows: int, stations: list, days: list) -> list[tuple]:
        pools = EXTRACTION_TIMES, stations, [None, *COUNTRIES], days, MEASURES, MEASURES
        return self.with_copies(
            [tuple(map(self.choice, pools)) for _ in range(num_rows)]
        )

    def readings(self) -> list[tuple]:
        rows = []
        for index in range(400):
            extracted_at = self.pick(
                *EXTRACTION_TIMES, utc(2025, 6, 30), utc(2025, 7, 1)
            )
            days = DAYS + [day for day in LATER_DAYS if day <= extracted_at.date()]
            pools = (
                [*STATIONS, "new"],
                TEXTS,
                [None, *COUNTRIES],
                days,
                TEMPERATURES,
                MEASURES,
            )
            status = self.pick(*[200] * 6, None, 503)
            rows.append((index - 9, extracted_at, *map(self.choice, pools), status))
        return self.with_copies(rows)

    def country(self) -> dict:
        names = [*TEXTS, "Unknown"]
        return self.record(
            cca3=[None, *COUNTRIES],
            name=[None, self.record(common=names, official=names)],
            population=[None, 0, -1, 5, 5, 2**40, 2**53 + 1, 2**53 + 2],
            area=MEASURES,
            region=names,
            subregion=names,
            capital=[self.some(names, 2)],
            latlng=[self.some(MEASURES, 3)],
        )

    def entry(self, dataset_id: str) -> dict:
        words = [
            *TEXTS,
            "Real Estate",
            "real-estate",
            " TEMPERATURES",
            "real",
            "estate",
            "b",
            "c",
        ]
        sizes = [None, 0, -1, 3, 2**40]
        return {"id": dataset_id} | self.record(
            name=words,
            category=[None, "climate", "climate", " Climate", "", "transit"],
            description=words,
            tags=[self.some(words, 9)],
            geography=[self.some([None, "global", "XAR", "xar"], 3)],
            metrics=[None, self.record(records=sizes, downloads=sizes)],
            expected_records=sizes,
            expected_file_size_mb=sizes,
            freshness_hours=[None, 0, 24, 9000],
            retention_snapshots=[None, -1, 0, 2, 5],
        )

    def catalog(self) -> dict[str, list]:
        timestamps = [*EXTRACTION_TIMES, utc(2025, 10, 31, 2), utc(2025, 11, 2)]
        snapshot_ids = range(-5, 150)
        log = [
            (
                n,
                self.choice(DATASETS),
                self.choice(timestamps),
                None,
                self.pick(None, "append"),
            )
            for n in sorted(self.sample(snapshot_ids, 120))
        ]
        for index, (snapshot_id, dataset_id, created_at, _, operation) in enumerate(
            log
        ):
            prior_ids = [None] + [row[0] for row in log[:index] if row[1] == dataset_id]
            parent_id = self.pick(
                *prior_ids[-1:] * 9,
                self.choice(prior_ids),
                snapshot_id,
                self.choice(snapshot_ids),
            )
            log[index] = snapshot_id, dataset_id, created_at, parent_id, operation
        dataset_ids = [*DATASETS, "unlogged"]
        removed_in_ids = [None] * 40 + [*snapshot_ids]
        files = [
            (
                f"f{n % 90}",
                self.choice(dataset_ids),
                added_in,
                self.choice(removed_in_ids),
                n % 7,
                n * 250_000,
            )
            for n, added_in in enumerate(self.sample(snapshot_ids, 150))
        ]
        version_tags = [
            "",
            "",
            "",
            "@",
            "@20250331",
            "@20250401",
            "@20250230",
            "@2025040",
            "@20250401@x",
        ]
        requests = [
            (
                request_id,
                self.choice(timestamps),
                self.pick(
                    None,
                    *[self.pick(*DATASETS, " cl1") + self.choice(version_tags)] * 9,
                ),
                self.pick(None, None, self.choice(snapshot_ids)),
                self.pick(None, None, utc(1969, 1, 1), self.choice(timestamps)),
            )
            for request_id in range(300)
        ]
        registered_ids = {*DATASETS, *[f"xx{n}" for n in range(40)]} - {"unlisted"}
        return {
            "dataset_registry": [self.entry(name) for name in sorted(registered_ids)],
            "snapshot_log": log,
            "data_files": files,
            "version_requests": self.with_copies(requests),
        }


def build_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "station_readings": generator.readings(),
        "climate_archive": generator.climate(90, [*STATIONS, "old"], DAYS),
        "climate_revisions": generator.climate(
            25, [*STATIONS[:5], "new"], DAYS + LATER_DAYS
        ),
        "coverage_boxes": [("XAR", 0.0, 0.3, 0.0, 0.3), ("XBE", 0.0, 0.6, 4.0, 4.3)],
        "listing_history": generator.history(),
        "country_feed": generator.with_copies([generator.country() for _ in range(60)]),
        **generator.crawl(),
        **generator.catalog(),
    }
