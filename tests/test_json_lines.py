"""Typed parsing and schema inference for JSON Lines. The corrupt lines are synthetic."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from feedwarden.operators.json_lines import infer_types, parse_objects
from feedwarden.plans.gating import load_json_lines
from feedwarden.queries.raw_text import json_infer_schema
from tests.helpers import write_text_file, collect_rows, table

CORRUPT_LINES = [
    *(
        '{"z":1} x',
        '{"z":1}{"z":2}',
        '{"z":1},{"z":2}',
        '{"z":1}]}',
        '[{"z":1}]',
        "{'z':1}",
    ),
    *(
        '{"z":1,}',
        '{"z":"cut',
        '{"z":NaN}',
        '{"z":01}',
        '{"z":1.}',
        '{"z":"\\q"}',
        '{"z":"\\u12"}',
    ),
    *(
        '{"z":"a\tb"}',
        "null",
        "7",
        "words",
        '{"z":1},null]}',
        '{"z":1},null],"other":[{}',
    ),
    *('{0"z":1}', '{"z":7""}'),
]


def infer_type(values: list) -> str:
    types = {type(value) for value in values} - {type(None)}
    if types == {list}:
        return f"array<{infer_type([element for value in values for element in value or ()])}>"
    if types and types <= {int, float}:
        return "bigint" if types == {int} else "double"
    return "struct" if types == {dict} else "boolean" if types == {bool} else "string"


def infer_reference_types(lines: list[str]) -> list[tuple[str, str]]:
    values_by_path = defaultdict(list)

    def walk(value, path):
        for key, child in value.items() if isinstance(value, dict) else ():
            values_by_path[".".join((*path, key))].append(child)
            walk(child, (*path, key))

    for line in lines:
        try:
            walk(json.loads(line), ())
        except json.JSONDecodeError:
            continue
    return sorted((path, infer_type(values)) for path, values in values_by_path.items())


def test_type_mismatch_yields_null_and_duplicate_key_uses_last_value(spark):
    expected_by_line = {
        '{"t":"x","n":"7","x":2}': (None, 2.0, "x"),
        '{"n":1,"n":2,"t":3}': (2, None, "3"),
        '{"n":1,"n":"many","t":""}': (None, None, ""),
        '{"n":"many","n":1,"x":"NaN"}': (1, None, None),
        '{"N":1,"t":"\\u00e9\\n"}': (None, None, "é\n"),
        " {}\r": (None, None, None),
    }
    schema = StructType.fromDDL("n bigint, x double, t string")
    parsed_df = parse_objects(
        table(spark, "line string", *expected_by_line), "line", schema
    )
    assert collect_rows(parsed_df) == list(expected_by_line.values())


def test_quarantines_corrupt_lines_unchanged_and_skips_blank_lines(spark, tmp_path):
    write_text_file(
        tmp_path / "in/a.json", "\n".join(['{"z":\r5}', "", " \t", *CORRUPT_LINES])
    )
    schema = StructType.fromDDL("z bigint")
    quarantine_dir = str(tmp_path / "corrupt")
    assert collect_rows(
        load_json_lines(spark, str(tmp_path / "in"), schema, quarantine_dir)
    ) == [5]
    assert sorted(collect_rows(spark.read.text(quarantine_dir))) == sorted(
        CORRUPT_LINES
    )


def test_parses_long_escaped_string_without_truncation(spark):
    document = {"t": 'a"b\\\n\u00e9' * 50_000, "n": 1}
    lines_df = table(
        spark, "line string", json.dumps(document), json.dumps(document)[:-12]
    )
    parsed_df = parse_objects(
        lines_df, "line", StructType.fromDDL("t string, n bigint")
    )
    assert collect_rows(parsed_df) == [tuple(document.values())]
    assert sorted(collect_rows(infer_types(lines_df, "line"))) == [
        ("n", "bigint"),
        ("t", "string"),
    ]


def test_infers_types_of_deeply_nested_empty_and_mixed_values(spark):
    nested_document = {"leaf": [[[[[[1.5]]]]]]}
    for level in range(9):
        nested_document = {f"level{level}0": nested_document}
    documents = [
        nested_document,
        {
            "mixed": {"inner": 1},
            "empty": {},
            "none": [],
            "": 1,
            'q"10': "12",
            "ID": True,
            "id": "",
        },
        {
            "mixed": 1,
            "huge": 10**50,
            "id": 2,
            "objects": [{"unseen": 1}],
            "ragged": [[1], 2],
        },
        {"looks": "true", "like": '{"a": 1}', "lists": [[], None, [None]]},
    ]
    lines = [*map(json.dumps, documents), '{"power" : 1E2, "whole": -0}']
    inferred_df = infer_types(
        table(spark, "line string", *lines, *CORRUPT_LINES), "line"
    )
    assert sorted(collect_rows(inferred_df)) == infer_reference_types(lines)


JSON_KEYS = st.sampled_from(["a", "b0", '"', "\\"])
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text('"\\:0{'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_KEYS, children),
)


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(st.dictionaries(JSON_KEYS, JSON_VALUES), min_size=1, max_size=5))
def test_inference_matches_reference_for_arbitrary_documents(spark, documents):
    lines = [json.dumps(document) for document in documents]
    inferred_df = infer_types(table(spark, "line string", *lines), "line")
    assert sorted(collect_rows(inferred_df)) == infer_reference_types(lines)


def test_inference_matches_reference_for_catalog_tables(spark, tables):
    expected = [
        (name, *entry)
        for name in ("book_lines", "color_lines")
        for entry in infer_reference_types(
            pq.read_table(f"{tables}/{name}.parquet")[1].to_pylist()
        )
    ]
    assert sorted(collect_rows(json_infer_schema(spark, tables))) == expected
