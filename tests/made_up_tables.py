"""Small synthetic input tables for the tests, including intentionally malformed lines."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelrank.plans.mood.columns import AROUSAL, VALENCE, VARIABLES
from panelrank.sources import schemas

HOLIDAYS = [
    (date(2012, 11, 11), "service"),
    (date(2012, 11, 12), "service_observed"),
    (date(2012, 12, 25), "midwinter"),
    (date(2013, 1, 1), "new_year"),
    (date(2013, 3, 10), "a town's own day"),
    (date(2013, 12, 25), "midwinter"),
    (date(2014, 1, 1), "new_year"),
    (date(2016, 7, 4), "summer"),
]

MOOD_HEADER = '"","id","time","variable","value"'
SEARCH_HEADER = ",".join(schemas.SEARCH_TRAIN.names)


def to_arrow(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(schemas.TABLES[name].toNullable())
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every known table as Parquet and return the directory. Tables missing from `tables` are written empty."""
    for name in schemas.TABLES:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    log = mood_log(rng)
    train = make_search_rows(rng, 60, labelled=True)
    test = make_search_rows(rng, 25, labelled=False)
    return {
        "mood_log": log,
        "mood_csv_lines": add_line_numbers(make_mood_lines(rng, log)),
        "search_train": train,
        "search_test": test,
        "search_csv_lines": add_line_numbers(make_search_lines(train[:30])),
        "val_scores": scores(rng, train[: len(train) // 2], ["a", "A", "it's / odd"]),
        "test_scores": scores(rng, test, ["a", "A"]),
        "holiday_calendar": HOLIDAYS,
        "rating_log": ratings(rng),
        "ad_train_lines": add_line_numbers(make_advert_lines(rng, 700, labelled=True)),
        "ad_test_lines": add_line_numbers(make_advert_lines(rng, 40, labelled=False)),
    }


def add_line_numbers(lines: list[str | None]) -> list[tuple]:
    return [(3 * i + 1, line) for i, line in enumerate(lines)]


def mood_log(rng: random.Random) -> list[tuple]:
    rows = []
    for person, events_per_day in {
        "P0000000": 60,
        "P0000001": 6,
        "P0000003": 6,
        "P0000009": 3,
        "p0000003 ": 4,
    }.items():
        for offset in range(45):
            day = datetime(2014, 3, 1) + timedelta(days=offset)
            if rng.random() < 0.1 or 30 <= offset < 37:
                continue
            skip_reports = person == "P0000009" and 10 < offset < 22
            for hour in rng.sample(
                range(8, 23), 0 if skip_reports else rng.randint(1, 3)
            ):
                reported_at = day + timedelta(hours=hour)
                rows += [
                    (person, reported_at, "mood", rng.randint(4, 9)),
                    (person, reported_at, AROUSAL, rng.randint(-2, 2)),
                ]
                rows.append(
                    (person, reported_at, VALENCE, rng.choice([None, -1, 0, 2]))
                )
            rows += [
                (person, day + timedelta(hours=hour), "activity", rng.random())
                for hour in (2, 15)
            ]
            for _ in range(events_per_day):
                timestamp = day + timedelta(hours=rng.uniform(4.5, 26.9))
                rows.append(
                    (
                        person,
                        timestamp,
                        rng.choice(["screen"] * 15 + [*VARIABLES[4:]]),
                        round(rng.uniform(-20, 300)),
                    )
                )
    noon = datetime(2014, 3, 5, 12)
    rows += [
        (person, timestamp, name, rng.choice([value, None, 3]))
        for person, timestamp, name, value in rng.sample(rows, 150)
    ]
    rows += [
        ("P0000003", noon, name, 1)
        for name in ("Mood", "mood ", "affect", "sleep", "appCat.santé", "a,b" * 900)
    ]
    rows += [("P0000003", noon, "screen", 5)] * 300 + [
        ("P0000004", noon, "mood", 7),
        ("P0000005", noon, "screen", 2),
    ]
    rng.shuffle(rows)
    return [(2 * i, *row) for i, row in enumerate(rows)]


def mood_line(row: tuple) -> str:
    row_id, person, timestamp, variable, reading = row
    return f'"{row_id}","{person}",{timestamp},"{variable}",{"NA" if reading is None else reading}'


def make_mood_lines(rng: random.Random, log: list[tuple]) -> list[str | None]:
    updates = [
        (
            row[0],
            row[1],
            row[2] + timedelta(days=rng.randint(0, 1)),
            row[3],
            rng.choice([None, 2.5]),
        )
        for row in log[:40]
    ]
    inserts = [(100_001 + 2 * i, *row[1:]) for i, row in enumerate(log[40:70])]
    singleton = next(row for row in log if row[1] == "P0000004")
    valid = [
        mood_line(row)
        for row in (
            *updates,
            *inserts,
            *log[:5],
            (singleton[0], "P0000003", *singleton[2:]),
        )
    ]
    return [
        MOOD_HEADER,
        *valid,
        valid[-3],
        None,
        "",
        valid[0][:25],
        valid[1] + ",1",
        "x" * 50_000,
        MOOD_HEADER,
    ]


def make_search_rows(
    rng: random.Random, n_searches: int, labelled: bool
) -> list[tuple]:
    """Generate skewed search results with a hot search key, a hot property key and one heavily duplicated row."""
    schema = schemas.SEARCH_TRAIN if labelled else schemas.SEARCH_TEST
    rows = []
    for i in range(n_searches):
        search = {
            "srch_id": i * 3 if i else 2**53 + 1,
            "date_time": datetime(2012, 11, 1, 2, 30)
            + timedelta(days=rng.choice([0, 129, rng.randint(0, 200)])),
            "site_id": rng.choice([-1, 5, 5]),
            "visitor_location_country_id": rng.choice([219, 219, 4, 55]),
            "srch_destination_id": rng.choice([7, 70_000]),
            "srch_length_of_stay": 400 if i == 1 else rng.choice([0, 1, 2, 9, 15]),
            "srch_booking_window": rng.randint(0, 90),
            "random_bool": rng.randint(0, 1),
        }
        n_results = {1: 1, 2: 150}.get(i, rng.randint(0, 7))
        for prop_id in [
            1,
            *rng.sample(range(2, 200 if n_results > 9 else 25), n_results),
        ]:
            country = rng.choice([219, 219, 4, 55, 99 if labelled else 98])
            row = {
                field.name: rng.choice([None, 1, -1] if field.nullable else [0, 1])
                for field in schema
            } | search
            row |= {
                "prop_id": prop_id,
                "prop_country_id": country,
                "prop_starrating": prop_id % 6,
                "prop_review_score": rng.choice([None, 0, prop_id % 5]),
                "prop_location_score1": prop_id % 3,
                "prop_location_score2": (
                    None if country == 99 else rng.choice([None, 0.1, prop_id / 200])
                ),
                "orig_destination_distance": (
                    None if country == 99 else rng.choice([None, rng.uniform(1, 900)])
                ),
                "price_usd": (
                    90_000
                    if rng.random() < 0.005
                    else rng.choice([0, 80, 80, rng.randint(50, 150)])
                ),
                "list_position": rng.choice([40, *range(1, 12)]),
                "srch_query_affinity_score": None,
                "srch_room_count": 1,
                "click_bool": int(rng.random() < 0.12),
                "booking_bool": int(rng.random() < 0.06),
            }
            rows.append(tuple(row[name] for name in schema.names))
    return rows + rng.sample(rows, 10) + [rows[3]] * 100


def search_line(row: tuple) -> str:
    return ",".join("NULL" if value is None else str(value) for value in row)


def make_search_lines(rows: list[tuple]) -> list[str | None]:
    def replace_field(name: str, text: str) -> str:
        return search_line(
            tuple(
                text if field == name else value
                for field, value in zip(schemas.SEARCH_TRAIN.names, rows[0])
            )
        )

    overrides = {
        "price_usd": [
            "$80",
            "NULL",
            "",
            " 80",
            "1e999",
            "NaN",
            "80d",
            "+8e1",
            ".5",
            "5.",
        ],
        "prop_starrating": ["2.5", "2147483648", "-2147483648", "+3", "null"],
        "prop_id": ["9223372036854775808", "0007"],
        "prop_review_score": ["", "Infinity"],
        "date_time": [
            "2013-02-30 10:00:00",
            "2013-03-10 24:00:00",
            "2013-03-10",
            "2013-03-10 02:30:00.5",
        ],
    }
    lines = [search_line(row) for row in rows] + [
        replace_field(name, text) for name, texts in overrides.items() for text in texts
    ]
    return [
        SEARCH_HEADER,
        *lines,
        None,
        "",
        "srch_id",
        lines[0][:60],
        lines[0] + ",0",
        "," * 53,
    ]


def scores(
    rng: random.Random, search_rows: list[tuple], models: list[str]
) -> list[tuple]:
    keys = sorted({(row[0], row[7]) for row in search_rows}) + [(3, 999), (999, 1)]
    probabilities = [None, *[i / 16 for i in range(9)] * 3]
    rows = [
        (*key, model, *rng.choices(probabilities, k=3))
        for model in models
        for key in keys
        if rng.random() < 0.9
    ]
    return rows + rng.sample(rows, 10) + [rows[0]] * 100


def ratings(rng: random.Random) -> list[tuple]:
    """Generate skewed ratings: user 1 rates every item, user 2 all but two, and many users only one."""
    items = [5 * i - 20 for i in range(130)]
    items_by_user = {1: items, 2: items[2:]} | {
        7 * user: rng.sample(items, rng.choice([1, 2, 9, 40])) for user in range(1, 30)
    }
    rows = [
        (
            user,
            item,
            rng.choice([0, 1, 4, 5]),
            datetime(2015, 3, 8, 2) + timedelta(seconds=rng.randint(0, 6)),
        )
        for user, user_items in items_by_user.items()
        for item in user_items + user_items[:2]
    ]
    return rows + [rows[-1]] * 100


def make_advert_lines(
    rng: random.Random, n_lines: int, labelled: bool
) -> list[str | None]:
    """Generate ad lines. Categorical field 1 is 'a' on exactly 200 lines and 'b' on 199; field 2 leaks the label."""
    lines = []
    for i in range(n_lines):
        label = rng.random() < 0.4
        numeric_fields = [
            rng.choice(
                [
                    "",
                    "0",
                    "-0",
                    "007",
                    "-3",
                    "999999999999999",
                    str(rng.randint(1, 900)),
                ]
            )
            for _ in range(13)
        ]
        categorical_fields = [
            "a" if i < 200 else "b" if i < 399 else "",
            "yes" if label else "no",
            "éz"[i % 2],
        ]
        categorical_fields += [
            rng.choice(["x", "x", "x", "X", "x ", "", f"{rng.getrandbits(32):08x}"])
            for _ in range(23)
        ]
        lines.append(
            "\t".join(
                [str(int(label))] * labelled + numeric_fields + categorical_fields
            )
        )
    malformed = [
        None,
        "",
        lines[0] + "\t",
        lines[0][:30],
        "\t".join(["2"] * labelled + ["1.5"] + ["1"] * 38),
    ]
    return (
        lines
        + malformed
        + [
            "\t".join(["1"] * labelled + [text] + [""] * 38)
            for text in ("+1", "1" * 16, "-", "٣")
        ]
    )
