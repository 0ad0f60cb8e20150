"""Small input tables covering edge cases. All data, including the malformed CSV text, is synthetic."""

import csv
import io
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quakesift.schema import (
    BUILDING_SCHEMA,
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    TABLE_SCHEMAS,
)

COMPOSED = "t\N{LATIN SMALL LETTER O WITH CIRCUMFLEX}le"
DECOMPOSED = "to\N{COMBINING CIRCUMFLEX ACCENT}le"
EDGE_CASE_STRINGS = [
    "",
    "B",
    " b ",
    "NA",
    "null",
    'say "b", twice',
    "it's `b`.c\\",
    "${spark.app.name}",
    "two\nlines",
    COMPOSED,
    DECOMPOSED,
    "\N{HOUSE BUILDING}",
    "\N{FULLWIDTH TILDE}",
    "long " * 120,
]
EDGE_CASE_NUMBERS = [None, -1, 0, 240, 1987]
LARGE_REGION_ID = 2**53
START_TIME = datetime(2024, 3, 1)


def _make_features(rng: Random) -> dict:
    region = 7 if rng.random() < 0.35 else rng.randrange(40)
    row = {
        "geo_level_1_id": region // 12,
        "geo_level_2_id": region // 4,
        "geo_level_3_id": (
            region if rng.random() > 0.03 else LARGE_REGION_ID + rng.randrange(2)
        ),
        "count_floors_pre_eq": rng.choice([1, 2, 2, 2, 2, 2, 2, 2, 3, 4]),
        "age": 5 * int(rng.expovariate(0.25)),
        "area_percentage": 1 + int(rng.gammavariate(3, 2)),
        "height_percentage": rng.randint(2, 8),
        "count_families": rng.choice([0, *[1] * 12, 2, 5]),
        **{
            name: (
                rng.choice("abbbc")
                if rng.random() > 0.03
                else rng.choice(EDGE_CASE_STRINGS)
            )
            for name in CATEGORY_COLUMNS
        },
        **{
            name: int(rng.random() < 0.5 / (1 + position))
            for position, name in enumerate(FLAG_COLUMNS)
        },
    }
    if rng.random() < 0.5:
        corrupted_column = rng.choice(FEATURE_COLUMNS)
        row[corrupted_column] = (
            None
            if corrupted_column in CATEGORY_COLUMNS
            else rng.choice(EDGE_CASE_NUMBERS)
        )
    return row | {"has_secondary_use_school": None, "has_secondary_use_hotel": 0}


def _make_buildings(rng: Random, ids: list[int]) -> list[dict]:
    """Generate building rows. About a third have identical features, and the first is all null except for its id."""
    shared_features = _make_features(rng) | {
        "count_floors_pre_eq": 2,
        "count_families": 1,
        "age": 15,
        "area_percentage": 6,
    }
    rows = [
        {"building_id": key}
        | (shared_features if rng.random() < 1 / 3 else _make_features(rng))
        for key in ids[1:]
    ]
    return [{"building_id": ids[0]}, *rows]


def _grade(rng: Random) -> int | None:
    return rng.choices([1, 2, 3, None, 0, 7], [15, 50, 30, 2, 2, 1])[0]


def _make_csv_lines(rng: Random) -> list[dict]:
    def make_record(**overrides: str) -> str:
        fields = {
            name: "" if value is None else value
            for name, value in _make_features(rng).items()
        }
        return ",".join(
            map(
                str,
                (
                    {"building_id": 5}
                    | fields
                    | dict.fromkeys(CATEGORY_COLUMNS, "b")
                    | overrides
                ).values(),
            )
        )

    def make_quoted_record() -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="").writerow(
            [6, *_make_features(rng).values()]
        )
        return buffer.getvalue()

    ages = [
        "007",
        "-0",
        "+7",
        " 7",
        "7 ",
        "7.0",
        "1e3",
        "-",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
        "7\n",
        "2147483648",
    ]
    keys = [
        "",
        "NA",
        '"NA"',
        '""',
        "9223372036854775807",
        "9223372036854775808",
        "0" * 30 + "1",
    ]
    levels = [
        '"a,b"',
        '"a""b"',
        '""""',
        '"""',
        'a"b',
        '"a"b',
        '"open',
        ' "a"',
        "na",
        '"' + 'x""' * 5000 + '"',
    ]
    files = {
        "sound.csv": [
            ",".join(BUILDING_SCHEMA.names),
            *[make_record()] * 2,
            *(make_quoted_record() for _ in range(20)),
        ],
        "decimal.csv": [
            make_record(age="2.5"),
            make_record(area_percentage="9" * 25),
            make_record(height_percentage="2."),
        ],
        "numbers.csv": [
            *(make_record(age=age) for age in ages),
            *(make_record(building_id=key) for key in keys),
        ],
        "quotes.csv": [make_record(roof_type=level) for level in levels],
        "broken.csv": [
            "",
            " ",
            "building_id",
            make_record() + ",",
            make_record()[:30],
            make_record() * 200,
        ],
        "blank.csv": ["," * 38],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [
        dict(zip(TABLE_SCHEMAS["survey_csv_lines"].names, (i, *line)))
        for i, line in enumerate(lines)
    ]


def _make_feed(
    rng: Random, id_column: str, time_column: str, building_ids: list[int], make_payload
) -> list[dict]:
    """Generate a shuffled feed with duplicates and one hot key. Whole-day offsets make ties and boundary cases common."""
    rows = []
    for event_id in range(150):
        event_time = START_TIME + timedelta(
            days=rng.randrange(20), microseconds=rng.choice([0, 0, 0, 1, 999_999])
        )
        rows.append(
            {
                id_column: event_id,
                "building_id": (
                    building_ids[1]
                    if rng.random() < 1 / 3
                    else rng.choice(building_ids)
                ),
                time_column: event_time if rng.random() > 0.1 else None,
                "received_at": event_time
                + timedelta(
                    hours=rng.choice([-2, 1, 24, 24, 500]), microseconds=event_id % 2
                ),
            }
            | make_payload()
        )
    return rng.sample(rows + rng.choices(rows, k=30), k=180)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(20240205)
    ids = [-5, 2**63 - 1, *rng.sample(range(2**40), 448)]
    train_ids = ids[:330]
    scoring_ids = ids[328:420]
    unknown_ids = ids[420:]
    surveyed_ids = train_ids[:40] + unknown_ids[:10]
    inspected_ids = surveyed_ids + train_ids[-3:]
    estimators = ["", "a", "A"]
    edge_case_values = [None, math.nan, math.inf, -math.inf, -0.0, 1e300]
    return {
        "train_values": _make_buildings(rng, train_ids),
        "train_labels": [
            {"building_id": key, "damage_grade": _grade(rng)}
            for key in train_ids[1:-6] + unknown_ids[:4]
        ]
        + [{"building_id": train_ids[0], "damage_grade": 3}],
        "test_values": _make_buildings(rng, scoring_ids),
        "submission_format": [
            {"building_id": key, "damage_grade": 1}
            for key in unknown_ids[-3:] + scoring_ids[:2:-1]
        ],
        "survey_csv_lines": _make_csv_lines(rng),
        "survey_feed": _make_feed(
            rng, "survey_id", "surveyed_at", surveyed_ids, lambda: _make_features(rng)
        ),
        "grade_feed": _make_feed(
            rng,
            "report_id",
            "graded_at",
            inspected_ids,
            lambda: {"damage_grade": _grade(rng)},
        ),
        "grade_estimates": [
            {
                "building_id": rng.choice(surveyed_ids),
                "estimator": rng.choice(estimators),
                "estimated_grade": _grade(rng),
            }
            for _ in range(200)
        ]
        + [
            {"building_id": key, "estimator": name, "estimated_grade": 2}
            for key in surveyed_ids
            for name in ("tie", "Tie")
        ],
        "geo_regions": [
            {"geo_level_3_id": i, "geo_level_2_id": i // 5, "geo_level_1_id": i // 13}
            for i in range(36)
        ],
        "events": [
            {
                "event_id": rng.randrange(250),
                "user_id": rng.choice([None, 1, 1, 1, rng.randrange(30)]),
                "event_type": rng.choice([None, "", "view", "View", "it's", "buy"]),
                "value": (
                    rng.lognormvariate(2, 1)
                    if rng.random() > 0.1
                    else rng.choice(edge_case_values)
                ),
            }
            for _ in range(300)
        ]
        + [{"event_id": 1, "user_id": 99}] * 2,
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_tables(data_dir: str, *names: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
        for name in names
    }
