"""Generate small test tables by sampling from pools of edge-case values.

All data is synthetic, including the card numbers and the corrupted lines.
"""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedwarden import schemas

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 1, 31, 23, 30, tzinfo=UTC)

TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n",
        "\u00a0",
        "null",
        "0042",
        "7E+03",
        "Ann",
        "ann",
        "Ann ",
    ),
    *(
        "\u00e9",
        "e\u0301",
        "🌿x",
        "\uffee",
        'say "hi"',
        '"',
        "a,b",
        "one\n\nthree",
        "end\\",
        "#1",
    ),
    *("a@b", "7/4/1985", "7/4/1985\n", "Featherstonehaugh", '\0"\0'),
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "unknown",
        "2024-07-01T09:30:00Z",
        "2024-07-02T09:30:00Z",
        "2024-02-29T23:59:59Z",
    ),
    *(
        "2024-02-30T10:00:00Z",
        "2024-07-01T24:00:00Z",
        "2024-07-01",
        "2024-07-01T09:30:00Z\n",
    ),
]
NUMERIC_STRINGS = [
    *(
        "",
        "1",
        "007",
        "-5",
        "-0",
        "2.50",
        "-0.01",
        "1e3",
        " 5",
        "+5",
        "5.",
        ".5",
        "NaN",
        "n/a",
    ),
    *("2147483648", "9223372036854775808", "12\n"),
]
FEEDS = {
    "landing/a": "avro",
    "landing/a2": "avro",
    "landing/b c+%41[1]{é}": "avro",
    "landing/idle": "avro",
    "landing/k": "csv",
    "landing/k 9": "csv",
    "landing/k/inner": "csv",
}
FILE_STEMS = [
    "u1",
    "x 7/u1",
    "u2",
    "u003",
    "u4",
    "u6",
    "u11",
    "u0",
    "spare",
    "u20240101093000",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every query input table to ``output_dir`` as Parquet."""
    random = Random(seed)
    ledger = _generate_ledger(random)
    key_fields = [
        ("location", pa.string()),
        ("file_name", pa.string()),
        ("record_no", pa.int64()),
    ]
    tables = {
        "feeds": [
            {"location": location, "datatype": datatype, "validation_type": "default"}
            for location, datatype in FEEDS.items()
        ],
        "avro_users": _generate_avro_users(random),
        "csv_records": _generate_csv_records(random),
        "stored_users": _with_duplicates(
            random, [_generate_stored_user(random) for _ in range(30)]
        ),
        "nested_users": _generate_nested_users(random),
        "run_ledger": ledger,
        "file_listing": _generate_file_listing(random, ledger),
        "movies": _with_duplicates(
            random, [_generate_movie(random) for _ in range(40)]
        ),
        "reviews": _with_duplicates(
            random, [_generate_review(random) for _ in range(60)]
        ),
        "book_lines": _generate_json_lines(random, _generate_book),
        "color_lines": _generate_json_lines(random, _generate_color),
        "suite_feeds": [
            {"location": location, "datatype": datatype, "validation_type": suite}
            for (location, datatype), suite in zip(
                FEEDS.items(), ["no rules", *["audit"] * 6]
            )
        ],
        "suite_rules": _build_suite_rules(),
        "raw_files": _build_raw_files(),
        "customer": [
            {"c_custkey": n, "c_acctbal": x} for n, x in enumerate([0.0, NAN, 5.0])
        ],
        "orders": [
            {"o_orderkey": n, "o_totalprice": x} for n, x in enumerate([None, 5.0])
        ],
        "lineitem": [{"l_orderkey": 1, "l_extendedprice": x} for x in (-1.0, 2.0, 2.0)],
    }
    arrow_schemas = {
        "avro_users": pa.schema(
            [*key_fields, *to_arrow_schema(schemas.DELIVERED_USER_SCHEMA)]
        ),
        "stored_users": to_arrow_schema(schemas.STORED_USER_SCHEMA),
        "nested_users": to_arrow_schema(schemas.NESTED_USER_SCHEMA),
        "run_ledger": to_arrow_schema(schemas.LEDGER_SCHEMA),
        "movies": to_arrow_schema(schemas.MOVIE_SCHEMA),
    }
    for name, rows in tables.items():
        random.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schemas.get(name)),
            output_dir / f"{name}.parquet",
        )


def _with_duplicates(random: Random, rows: list) -> list:
    return rows + random.choices(rows, k=len(rows) // 4)


def _generate_file_names(random: Random, datatype: str) -> list[tuple[str, str]]:
    return [
        (location, f"{datatype}/{name}")
        for location in FEEDS
        if FEEDS[location] == datatype and location != "landing/idle"
        for name in [f"{stem}.{datatype}" for stem in random.sample(FILE_STEMS, 9)]
        + [f"u5.{datatype}.tmp", f"u5.{datatype.upper()}"]
        + [f"_u2.{datatype}", f".by hand/.u4.{datatype}"]
    ]


def _generate_user(random: Random, flawless: bool = False) -> dict:
    def sample_value(pool: list) -> object:
        return random.choice(
            [value for value in pool if value is not None or not flawless]
        )

    return {name: sample_value(TEXTS) for name in schemas.USER_COLUMNS} | {
        "registration_dttm": sample_value(TIMESTAMP_STRINGS),
        "id": sample_value(
            [None, 0, 0, 0, -1, 2**63 - 1, *random.sample(range(90), 6)]
        ),
        "cc": sample_value([None, 0, -4, 4000000000000002]),
        "salary": sample_value(
            [None, NAN, INF, 0.0, 1.5, 9e4] + ([] if flawless else [-INF, -0.01])
        ),
    }


def _generate_avro_users(random: Random) -> list[dict]:
    redelivered_users = [_generate_user(random, flawless=True) for _ in range(3)]
    rows = []
    for location, file_name in _generate_file_names(random, "avro"):
        valid_only = random.random() < 0.3
        users = [
            _generate_user(random, valid_only) for _ in range(random.randint(1, 4))
        ]
        for record_no, user in enumerate(
            users + random.sample(redelivered_users, random.randint(0, 1)), 1
        ):
            key = {"location": location, "file_name": file_name, "record_no": record_no}
            rows.append(key | user)
    return rows


def _format_csv_line(fields: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_csv_records(random: Random) -> list[dict]:
    default_header = list(schemas.USER_COLUMNS)
    headers = [
        default_header,
        default_header[::-1],
        [name for name in default_header if name != "salary"],
        [*default_header, "phone, home", "a.b`c"],
        [
            name.title() if name in ("email", "salary") else name
            for name in default_header
        ],
        ["salary"],
    ]
    rows = []
    for location, file_name in _generate_file_names(random, "csv"):
        header = random.choice(headers)
        numeric_pools = dict.fromkeys(("id", "cc", "salary"), NUMERIC_STRINGS)
        pools = (
            dict.fromkeys(header, TEXTS)
            | {"registration_dttm": TIMESTAMP_STRINGS}
            | numeric_pools
        )
        if random.random() < 0.5:
            pools |= {
                "registration_dttm": TIMESTAMP_STRINGS[3:6],
                "id": ["1", "-007"],
                "cc": ["", "4" * 16],
            }
        records = [header]
        for _ in range(random.choice([0, 1, 3, 6])):
            fields = [random.choice(pools[name]) for name in header]
            ragged_rows = [fields[:1], fields[:-1] or [""], [*fields, ""]]
            records.append(random.choice([fields] * 6 + ragged_rows))
        for record_no, fields in enumerate(records):
            text = _format_csv_line(
                fields, random.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
            )
            key = {"location": location, "file_name": file_name, "record_no": record_no}
            rows.append(key | {"record_text": text})
    return rows


def _build_suite_rules() -> list[dict]:
    rules = [
        ("Keys", "Error", "Size", "*", [], "", 1.0, 9.0),
        (
            "Keys",
            "Error",
            "Uniqueness",
            "name",
            ["first_name", "last_name"],
            "",
            0.5,
            1.0,
        ),
        ("Keys", "Error", "Uniqueness", "id", ["id"], "", 0.0, 1.0),
        ("Pay", "Warning", "Mean", "salary", ["salary"], "", 0.0, 1e5),
        ("Pay", "Warning", "Mean", "cc", ["cc"], "", 0.0, 1e5),
        ("Pay", "Warning", "Correlation", "cc,salary", ["cc", "salary"], "", -0.5, 0.5),
        ("Pay", "Warning", "Compliance", "paid", ["salary"], "salary > 0", 0.5, 1.0),
        (
            "Rest",
            "Error",
            "Compliance",
            "titled",
            ["title"],
            "title IS NOT NULL",
            0.0,
            1.0,
        ),
        ("Rest", "Error", "Completeness", "a.b`c", ["a.b`c"], "", 0.0, 1.0),
    ]
    columns = "check_name check_level name instance column_names predicate at_least at_most".split()
    return [{"validation_type": "audit"} | dict(zip(columns, rule)) for rule in rules]


def _build_raw_files() -> list[dict]:
    files = {"_page2.avro": b"<html>", "cut2.avro": b"Obj\x01\x02", "empty2.avro": b""}
    return [
        {
            "location": "landing/a2",
            "file_name": f"avro/{name}",
            "content_hex": content.hex(),
        }
        for name, content in files.items()
    ]


def _generate_timestamp(random: Random) -> datetime:
    return START + timedelta(hours=random.choice([0, 1, 24, 25, 700]))


def _generate_stored_user(random: Random) -> dict:
    registered_at = random.choice([None, _generate_timestamp(random)])
    return _generate_user(random) | {
        "registration_dttm": registered_at,
        "cc": random.choice(TEXTS),
    }


def _generate_nested_users(random: Random) -> list[dict]:
    def generate_name_parts() -> dict:
        return {
            part: random.choice([None, "", "Ann"]) for part in ("full", "first", "last")
        }

    rows = []
    for _ in range(40):
        keys = random.sample(
            ["0", "1", "2", "10", "", "a.b", "🌿", "\uffee"], random.randint(0, 4)
        )
        letters = [(key, random.choice([None, "", "x"])) for key in keys]
        name = generate_name_parts() | {
            "components": random.choice([None, [], [None], ["a", "a", None]]),
            "name": random.choice([None, generate_name_parts()]),
        }
        user = _generate_user(random)
        variants = [
            None,
            {},
            *(name | {"last_letters": m} for m in (None, letters, letters[::-1])),
        ]
        rows += [user | {"name": variant} for variant in random.choices(variants, k=3)]
    return rows


def _generate_ledger_row(
    random: Random, location: str, checkpoint: int, timestamp: datetime
) -> dict:
    def make_metric(name: str, instance: str, value: float) -> dict:
        success = random.random() < 0.9
        entity = "Dataset" if name == "Size" else "Column"
        return dict(
            zip(
                schemas.METRIC_SCHEMA.names,
                (entity, name, instance, success, value * success),
            )
        )

    def make_check_results(name: str, level: str, metrics: list[dict]) -> list[dict]:
        outcomes = [m["value"] >= 1 for m in metrics]
        recorded_metrics = [random.choice([m, None]) for m in metrics]
        entries = (
            (
                name,
                level,
                all(outcomes),
                m["instance"],
                passed,
                None if passed else "missed",
                recorded_metric,
            )
            for m, passed, recorded_metric in zip(metrics, outcomes, recorded_metrics)
        )
        return [dict(zip(schemas.VALIDATION_SCHEMA.names, entry)) for entry in entries]

    size_metric = make_metric(
        "Size", "*", random.choice([0.0, 8.0, 40.0, 400.0, 404.0])
    )
    columns = random.sample(
        ["id", "email", "Email", "phone"], random.choice([0, 3, 3, 4])
    )
    completeness_metrics = [
        make_metric("Completeness", name, random.choice([1.0, 1.0, 0.75]))
        for name in columns
    ]
    salary_metrics = [
        make_metric("Compliance", "salary is non-negative", random.choice([1.0, 0.5]))
    ]
    datatype = FEEDS.get(location, "csv")
    files = [f"{location}/{datatype}/u{checkpoint}.{datatype}"][
        : random.choice([0, 1, 1])
    ]
    validation = (
        make_check_results(
            "Size nonzero", "Error", [size_metric][: random.randint(0, 1)]
        )
        + make_check_results(
            "Salary positive", "Error", salary_metrics[: random.choice([0, 1, 1, 1])]
        )
        + make_check_results("Fields complete", "Warning", completeness_metrics)
    )
    values = (
        location,
        checkpoint - 1,
        datatype,
        timestamp,
        "default",
        checkpoint,
        files,
        len(files),
    )
    return dict(
        zip(
            schemas.LEDGER_SCHEMA.names,
            (*values, [*completeness_metrics, size_metric], validation),
        )
    )


def _generate_ledger(random: Random) -> list[dict]:
    checkpoints_by_location = {
        "landing/a": [1, 3],
        "landing/a2": [1],
        "landing/k": [1],
        "landing/k/inner": [3],
        "landing/idle": [2, 3],
        "landing/old": [*range(1, 12), 13],
        "landing/long": [1, 2, *range(4090, 4100), 9000, 30_000, 30_001],
    }
    rows = [
        _generate_ledger_row(random, location, checkpoint, timestamp)
        for location in checkpoints_by_location
        for checkpoint in checkpoints_by_location[location]
        for timestamp in dict.fromkeys(
            _generate_timestamp(random) for _ in range(random.choice([1, 1, 3]))
        )
    ]
    return _with_duplicates(random, rows)


def _generate_file_listing(random: Random, ledger: list[dict]) -> list[dict]:
    locations = sorted({*FEEDS, *(row["location"] for row in ledger), "landing/stray"})
    stems = [
        *FILE_STEMS,
        "u5",
        "u14",
        "u15",
        "u17",
        "u4096",
        "u30002",
        "u2147483647",
        "u2147483648",
    ]
    return [
        {
            "path": f"{location}/{subdir}/{stem}.{extension}",
            "location": location,
            "size_bytes": random.choice([0, 1, 5, 2**40]),
            "modified_at": _generate_timestamp(random),
        }
        for location in locations
        for stem in [*stems, "u" + "9" * 25, "u" + "0" * 25 + "2"]
        for subdir in ("csv", "avro", "avro-nested/3")
        for extension in ("csv", "avro", "CSV", "csv.crc")
        if random.random() < 0.5
    ]


def _generate_movie(random: Random) -> dict:
    return {name: random.choice(TEXTS) for name in schemas.MOVIE_SCHEMA.names} | {
        "director": None,
        "major_genre": random.choice([None, "", "Drama", "drama", "Drama "]),
        "imdb_rating": random.choice([None, 6.1]),
        "imdb_votes": random.choice([None, 1, 20, 300]),
        "production_budget": random.choice([2**62, 2**61, 5]),
        "rotten_tomatoes_rating": None,
        "running_time_min": 10**6 + random.randint(0, 90),
        "us_dvd_sales": random.choice([None, None, -1, 0, random.randint(1, 99)]),
        "us_gross": random.choice([None, -1, 0, 12]),
        "worldwide_gross": random.randint(-1, 9),
    }


def _generate_review(random: Random) -> dict:
    return {
        "review_id": random.choice(TEXTS),
        "product_id": random.choice([None, 1, 1, 1, random.randint(2, 9)]),
        "star_rating": random.choice([None, NAN, INF, -INF, 0.0, 3.9, 4.0, 10.0]),
        "total_votes": random.choice([None, -1, 3, 3, 8]),
        "helpful_votes": random.choice([None, 0, 9]),
        "posted_at": random.choice(
            [None, _generate_timestamp(random), START.replace(year=1969)]
        ),
        "received_at": _generate_timestamp(random),
    }


def _generate_book(random: Random) -> dict:
    return {
        name: random.choice([*TEXTS, 1984]) for name in schemas.BOOK_SCHEMA.names
    } | {
        "sequence_i": random.choice([None, 1, -2]),
        "inStock": random.choice([None, True, False, "true", 1]),
        "price": random.choice([None, 5, -2.5, "-3", "NaN", [1]]),
        "pages_i": random.choice(
            [None, 300, "300", "many", 1.5, 2**70, {"pages_i": 1}]
        ),
        "ID": "other",
    }


def _generate_color(random: Random) -> dict:
    rgba = random.choice([None, [], [1, None, 300], "red", {"r": 1}])
    return {name: random.choice(TEXTS) for name in ("color", "category", "type")} | {
        "code": random.choice(
            [None, "x", [1], {}, {"rgba": rgba, "hex": "#fff"}, {"rgba": rgba}]
        ),
        "other": random.choice(
            [None, 5, {"type": random.choice(TEXTS), "finish": {"type": "no"}}]
        ),
    }


def _generate_json_lines(random: Random, record_factory) -> list[dict]:
    lines = ["", " \t", "{}", "null", "[]", '[{"id": "x"}]', "cut off", "{'id': 'x'}"]
    for _ in range(60):
        fields = list(record_factory(random).items())
        sampled_fields = dict(random.sample(fields, random.randint(3, len(fields))))
        line = json.dumps(sampled_fields, ensure_ascii=random.random() < 0.5)
        lines.append(
            random.choice([line] * 6 + [f" {line} ", line[:-1], f"{line} x", line * 2])
        )
    return [
        {"line_id": n, "line_text": line}
        for n, line in enumerate(_with_duplicates(random, lines))
    ]
