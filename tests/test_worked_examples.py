"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from feedwarden import schemas
from feedwarden.plans import late_files, users
from feedwarden.plans.late_files import CorrectedMetrics
from feedwarden.plans.users import export_sorted, upsert_deliveries
from feedwarden.queries import deliveries, launches, nested, profiles, raw_text, trends
from feedwarden.sources.formats import read_table
from feedwarden.workspace import session_settings
from tests.helpers import collect_sorted, physical_plan, collect_rows

NAN = float("nan")
RECORD_KEY_FIELDS = [
    ("location", pa.string()),
    ("file_name", pa.string()),
    ("record_no", pa.int64()),
]
SCHEMAS = {
    "avro_users": pa.schema(
        [*RECORD_KEY_FIELDS, *to_arrow_schema(schemas.DELIVERED_USER_SCHEMA)]
    ),
    "csv_records": pa.schema([*RECORD_KEY_FIELDS, ("record_text", pa.string())]),
    "color_lines": pa.schema([("line_id", pa.int64()), ("line_text", pa.string())]),
    "stored_users": to_arrow_schema(schemas.STORED_USER_SCHEMA),
    "nested_users": to_arrow_schema(schemas.NESTED_USER_SCHEMA),
    "run_ledger": to_arrow_schema(schemas.LEDGER_SCHEMA),
}


@pytest.fixture
def folder(tmp_path):
    """Provide a function that writes Parquet tables and returns their directory. Omitted columns are null."""

    def write_tables(**tables):
        for name, records in tables.items():
            arrow_table = pa.Table.from_pylist(records, SCHEMAS[name])
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def avro(path, *records):
    location, file_name = path.split("/")
    file_key = {"location": location, "file_name": file_name}
    return [
        file_key | {"record_no": record_no} | record
        for record_no, record in enumerate(records, 1)
    ]


def make_csv_records(path, *lines):
    return avro(
        path, *({"record_no": i, "record_text": line} for i, line in enumerate(lines))
    )


def make_metric(instance, value):
    name = "Size" if instance == "*" else "Completeness"
    return {
        "name": name,
        "instance": instance,
        "success": value is not None,
        "value": value or 0.0,
    }


def run(location, checkpoint, month_day, size=1, **kwargs):
    array_fields = {
        name: kwargs.pop(name, []) for name in ("validation", "input_files")
    }
    return array_fields | {
        "location": location,
        "datatype": "avro",
        "new_checkpoint": checkpoint,
        "run_timestamp": datetime.fromisoformat(f"2024-{month_day}T23:00").replace(
            tzinfo=UTC
        ),
        "metrics": [
            make_metric("*", size),
            *(make_metric(*completeness) for completeness in kwargs.items()),
        ],
    }


def make_validation_result(success, metric):
    names = {"check_name": "c", "constraint_name": "k"}
    return names | {"constraint_success": success, "constraint_metric": metric}


def test_csv_header_drift(spark, folder):
    expected_header = ",".join(schemas.USER_COLUMNS)
    drifted_header = expected_header.replace("email", "Email").replace(
        "id,first_name", "first_name,id"
    )
    records = make_csv_records(
        "a/x", expected_header, '"1,2"' + "," * 12, "," * 13, "1"
    ) + make_csv_records("a/y", f"{drifted_header},phone")
    assert collect_sorted(
        raw_text.csv_header_drift(spark, folder(csv_records=records))
    ) == [
        ("a", "x", [], [], False, 3, 2),
        ("a", "y", ["email"], ["Email", "phone"], True, 0, 0),
    ]


def test_csv_infer_types(spark, folder):
    records = [
        *make_csv_records("a/u1.csv", "n,t", '"-7",2024-07-01T09:30:00Z', ","),
        *make_csv_records("a/u3.csv", "n", "1"),
        *make_csv_records("a/v03.csv", "n", "2147483648"),
        *make_csv_records("a/u4.csv", "t,n,e", "2024-02-30T09:30:00Z,1e3"),
        *make_csv_records("a/spare.csv", "n", "x"),
    ]
    assert collect_sorted(
        raw_text.csv_infer_types(spark, folder(csv_records=records)).drop("location")
    ) == [
        (1, "n", "int", None),
        (1, "t", "timestamp", None),
        (3, "n", "bigint", "int"),
        (4, "e", "string", None),
        (4, "n", "double", "bigint"),
        (4, "t", "string", "timestamp"),
    ]


def test_blank_text_profile(spark, folder):
    records = avro(
        "a/u", *({"title": text} for text in (None, "", " \t\r\n", "null", "\xa0"))
    )
    profile = profiles.blank_text_profile(spark, folder(avro_users=records))
    assert profile.count() == 10
    assert collect_rows(profile.where("column_name = 'title'")) == [
        ("a", "title", 1, 1, 1, 0.8, 0.4)
    ]


def test_cumulative_batch_metrics(spark, folder):
    records = [
        *avro("a/u1.avro", {"salary": NAN}),
        *avro("a/u2.avro", {"id": 1, "salary": 10}, {"id": 2}, {"id": 3, "salary": 20}),
        *avro("a/u9.avro", {"id": 1, "salary": 60}),
        *avro("a/u9.avro.tmp", {"id": 2}),
    ]
    assert collect_sorted(
        deliveries.cumulative_batch_metrics(spark, folder(avro_users=records))
    ) == [
        ("a", 1, 1, 1, 1.0, None, None),
        ("a", 2, 3, 4, 0.75, 15.0, 1.0),
        ("a", 9, 1, 5, 0.8, 30.0, 0.5),
    ]


def test_duplicate_keys(spark, folder):
    duplicate = {"id": 1, "salary": NAN}
    records = avro(
        "a/u",
        duplicate,
        duplicate,
        {"id": 2},
        {"id": 2, "title": ""},
        {"id": 3},
        {},
        {},
    )
    records += avro("a/v", duplicate) + avro("b/u", duplicate)
    assert collect_sorted(
        deliveries.duplicate_keys(spark, folder(avro_users=records))
    ) == [
        (1, 4, 3, 2, 1),
        (2, 2, 1, 1, 2),
    ]


def test_constraint_failure_rates(spark, folder):
    ledger = [
        run(
            "a",
            1,
            "01-01",
            validation=[make_validation_result(False, make_metric("x", 0.1))],
        ),
        run(
            "a",
            1,
            "01-02",
            validation=[make_validation_result(True, make_metric("x", 1))],
        ),
        run(
            "a",
            2,
            "01-03",
            validation=[make_validation_result(False, make_metric("x", 0.5))],
        ),
        run(
            "a",
            3,
            "01-04",
            validation=[make_validation_result(False, make_metric("x", None))],
        ),
        run("b", 1, "01-01", validation=[make_validation_result(False, None)]),
    ]
    assert collect_rows(
        trends.constraint_failure_rates(spark, folder(run_ledger=ledger))
    ) == [("avro", "c", "k", 4, 3, 0.75, 2, 2, 0.5)]


def test_monthly_completeness(spark, folder):
    ledger = [
        *[run("a", 1, "01-31", 30, id=1)] * 2,
        run("b", 1, "01-02", 10, id=0.6),
        run("b", 2, "01-03", 0, id=0.1),
        run("b", 3, "01-04", 99, id=None),
        run("b", 4, "02-01", 5, id=0.2),
    ]
    assert collect_sorted(
        trends.monthly_completeness(spark, folder(run_ledger=ledger))
    ) == [
        ("avro", "2024-01", "id", 2, 40, 0.9, 0.6),
        ("avro", "2024-02", "id", 1, 5, 0.2, 0.2),
    ]


def test_ledger_schema_changes_and_metric_history(spark, folder):
    ledger = [
        run("a", 1, "03-01", id=0.5, email=1),
        run("a", 4, "02-01", id=None, Email=1),
        run("a", 6, "01-01", id=0.1),
        run("a", 6, "01-02", Email=1, id=0.7),
    ]
    data_dir = folder(run_ledger=ledger)
    assert collect_sorted(
        trends.ledger_schema_changes(spark, data_dir).drop("run_timestamp")
    ) == [
        ("a", 4, "Email", "added", 1),
        ("a", 4, "email", "removed", 1),
    ]
    history = trends.metric_history(spark, data_dir).where("instance = 'id'")
    assert collect_sorted(
        history, "new_checkpoint", "value", "previous_checkpoint", "previous_value"
    ) == [
        (1, 0.5, None, None),
        (6, 0.7, 1, 0.5),
    ]


def test_flatten_ledger_validations(spark, folder):
    duplicate_runs = [
        run(
            "a",
            1,
            "01-01",
            validation=[make_validation_result(False, make_metric("x", None))],
        )
    ] * 2
    ledger = [
        *duplicate_runs,
        run("a", 2, "01-02", validation=[make_validation_result(True, None)]),
        run("a", 3, "01-03"),
    ]
    flattened = launches.flatten_ledger_validations(spark, folder(run_ledger=ledger))
    columns = (
        "constraint_success",
        "constraint_metric__instance",
        "constraint_metric__value",
    )
    assert collect_sorted(flattened, "new_checkpoint", *columns) == [
        *[(1, False, "x", 0)] * 2,
        (2, True, None, None),
    ]


def test_union_user_formats(spark, folder):
    avro_record = {"cc": 42, "title": "", "registration_dttm": "1970-01-01T00:01:00Z"}
    data_dir = folder(
        csv_records=make_csv_records("a/u", "cc,id,salary,title", '0042,1.5,-2.5,""'),
        avro_users=avro("b/u", avro_record),
        stored_users=[{"id": 7, "cc": "4-2"}],
    )
    select_exprs = (
        "datatype",
        "bigint(registration_dttm)",
        "id",
        "cc",
        "salary",
        "title",
    )
    assert collect_sorted(
        deliveries.union_user_formats(spark, data_dir), *select_exprs
    ) == [
        ("avro", 60, None, "42", None, ""),
        ("csv", None, None, "0042", -2.5, None),
        ("parquet", None, 7, "4-2", None, None),
    ]


def test_preview_rows(spark, folder):
    records = avro("a/u", {"id": 5}, {"id": 4, "salary": NAN}, {"id": 3, "salary": 1})
    records += avro("Z/u", {"id": 2, "salary": 1}, {"id": 1, "salary": -1})
    preview = deliveries.preview_rows(spark, folder(avro_users=records))
    assert collect_sorted(preview, "position", "id") == [(n, n) for n in range(1, 6)]


def test_explode_name_collections_and_discover_map_keys(spark, folder):
    names = [
        {"components": ["x", None], "last_letters": [("2", None), ("10", "k")]},
        {"components": [], "last_letters": [("2", "c")]},
        {},
        None,
    ]
    data_dir = folder(
        nested_users=[{"id": n, "name": name} for n, name in enumerate(names)]
    )
    assert collect_sorted(nested.explode_name_collections(spark, data_dir)) == [
        (0, "components", "0", "x"),
        (0, "components", "1", None),
        (0, "last_letters", "10", "k"),
        (0, "last_letters", "2", None),
        (1, "last_letters", "2", "c"),
    ]
    assert collect_sorted(nested.discover_map_keys(spark, data_dir)) == [
        ("10", 1, "name__last_letters__10", 1, 1),
        ("2", 2, "name__last_letters__2", 2, 1),
    ]


def test_array_with_invalid_elements_preserves_length(spark, folder):
    rgba_values = [
        "[1, 0.5, null, 300]",
        f"[{10**20}, -2]",
        '[[1], {"r": 1}, true, 4]',
        "[]",
        "7",
    ]
    lines = [f'{{"code": {{"rgba": {rgba}, "hex": "#fff"}}}}' for rgba in rgba_values]
    data_dir = folder(
        color_lines=[{"line_id": n, "line_text": line} for n, line in enumerate(lines)]
    )
    assert collect_rows(
        raw_text.flatten_colors_json(spark, data_dir), "code__rgba", "code__hex"
    ) == [
        (rgba, "#fff")
        for rgba in ([1, None, None, 300], [None, -2], [None] * 3 + [4], [], None)
    ]


def test_upsert_keeps_latest_record_and_breaks_ties_by_delivery_order(spark, folder):
    old, new = ({"registration_dttm": f"202{year}-01-01T00:00:00Z"} for year in (3, 4))
    records = avro(
        "a/u", new | {"id": 1, "title": "newest"}, {"id": 2, "title": "a"}, {}
    )
    records += avro(
        "b/u", old | {"id": 1}, {"id": 1}, {"id": 2}, {"id": 2, "title": "last"}
    )
    data_dir = folder(
        avro_users=records, stored_users=[{"id": n} for n in (1, 1, 3, 3, None)]
    )
    source_df = read_table(spark, data_dir, "avro_users")
    merged_df = upsert_deliveries(f"{data_dir}/stored_users.parquet", source_df)
    assert collect_sorted(merged_df, "id", "title", "action") == [
        (1, "newest", "updated"),
        (2, "last", "inserted"),
        *[(3, None, "kept")] * 2,
        (None, None, "kept"),
    ]


def test_merge_scans_only_late_files_and_is_idempotent(
    spark, folder, tmp_path, monkeypatch
):
    def measure_spy(df, *args):
        scan_plans.append(physical_plan(df))
        return original_measure(df, *args)

    scan_plans = []
    original_measure = late_files.measure
    monkeypatch.setattr(late_files, "measure", measure_spy)
    records = (
        avro("a/u1.avro", {})
        + avro("a/late1.avro", {"id": 1}, {})
        + avro("a/u2.avro", {})
    )
    ledger = [run("a", 1, "01-01", 8, id=0.25, input_files=["a/u1.avro"])]
    data_dir = folder(avro_users=records, run_ledger=ledger)
    inputs = [
        read_table(spark, data_dir, name) for name in ("run_ledger", "avro_users")
    ]
    metrics_store = CorrectedMetrics(spark, str(tmp_path / "corrected"))
    file_listings = []
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        for _ in range(2):
            metrics_store.merge(*inputs, ["id"], "avro")
            file_listings.append(set((tmp_path / "corrected").rglob("*")))

    corrected = collect_sorted(
        metrics_store.read(), "instance", "late_rows", "new_value"
    )
    assert corrected == [("*", 2, 10), ("id", 2, 0.3)]
    assert len(scan_plans) == 1 and "EqualTo(file_name,late1.avro)" in scan_plans[0]
    assert file_listings[0] == file_listings[1]


def test_export_stays_sorted_when_partitions_exceed_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(users, "_MOST_ORDERED_FILES", 2)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        export_sorted(spark.range(99, 0, -1), ["id"], ["id"], str(tmp_path / "out"))
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in sorted(tmp_path.glob("out/part-*"))
    ]
    assert (len(ids_per_file), sum(ids_per_file, [])) == (2, list(range(1, 100)))
