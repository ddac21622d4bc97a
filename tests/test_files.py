"""Tests for CSV, text, staging, branch and database I/O. The malformed files are synthetic test data."""

import csv
import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from tallymill.jobs.step_values import stage_values, load_staged_values
from tallymill.plans.step_results import stage_values_json
from tallymill.schemas import TASK_VALUES
from tallymill.sources.branches import load_branches, write_routes
from tallymill.sources.csv_files import bulk_load, export_csv, load_csv, read_export
from tallymill.sources.staging import stage_csv, stage_json, read_staged
from tallymill.sources.tables import ensure_table
from tallymill.sources.text_files import append_text, scan_text
from tests.compare import assert_rows_equal
from tests.frames import at, get_physical_plan, read_rows
from tests.odd_tables import TEXTS

EDGE_CASE_TEXTS = [
    *TEXTS,
    '"',
    '""',
    '\\"',
    "\r",
    "a\r",
    "\n",
    "\r\n",
    "\t",
    "#a",
    "\x00",
    "\ufeffa",
    "x" * 100_000,
]
CELL_STRATEGY = st.none() | st.text('a,"\\\r\n N#\t\x00é') | st.text()


def test_csv_loads_with_explicit_or_inferred_schema(spark, tmp_path):
    (tmp_path / "orders.csv").write_text('ID,Name\n1,"a ""b"", c"\n2,\n')
    expected = [(1, 'a "b", c'), (2, None)]
    assert_rows_equal(
        load_csv(spark, str(tmp_path), "id bigint, name string"), expected
    )
    inferred = load_csv(spark, str(tmp_path))
    assert inferred.dtypes == [("id", "int"), ("name", "string")]
    assert_rows_equal(inferred, expected)


@pytest.mark.parametrize(
    "content", ["name,id\n1,2\n", "id,name\nmany,a\n", "id,name\n1,a,extra\n"]
)
def test_csv_load_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "orders.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_csv(spark, str(tmp_path), "id bigint, name string").collect()


def test_export_writes_standard_csv_and_overwrites_previous_export(
    spark, frame, tmp_path
):
    export_dir = tmp_path / "export"
    schema = "a string, b string"
    rows = [(text, text) for text in EDGE_CASE_TEXTS]
    export_csv(frame([("earlier", "export")], schema), str(export_dir))
    export_csv(
        frame(rows, schema).repartition(len(rows)), str(export_dir), quote_all=True
    )
    assert_rows_equal(read_export(spark, str(export_dir), schema), rows)
    stdlib_row_counts = Counter()
    for path in export_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_row_counts.update(map(tuple, csv.reader(file)))
    assert stdlib_row_counts == Counter(rows)


def test_export_distinguishes_null_from_strings(spark, frame, tmp_path):
    rows = list(enumerate([None, *EDGE_CASE_TEXTS]))
    schema = "n int, text string"
    export_csv(frame(rows, schema), str(tmp_path / "export"), header=True)
    assert_rows_equal(
        read_export(spark, str(tmp_path / "export"), schema, header=True), rows
    )


def test_export_does_not_overwrite_unrelated_files(frame, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        export_csv(frame([(1,)], "n int"), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


@pytest.mark.parametrize("bad_record", ["3;a;extra", ";no id", "many;a"])
def test_bulk_load_is_positional_and_atomic(spark, db, tmp_path, bad_record):
    ensure_table(spark, f"{db}.t", "id int not null, name string")
    (tmp_path / "good.csv").write_text('1;"a;b"\n1;"a;b"\n')
    (tmp_path / "bad.csv").write_text(f"2;c\n{bad_record}\n")
    bulk_load(spark, str(tmp_path / "good.csv"), f"{db}.t", sep=";")
    with pytest.raises(Exception, match="FAILED_READ_FILE|Null in required"):
        bulk_load(spark, str(tmp_path / "bad.csv"), f"{db}.t", sep=";")
    assert_rows_equal(spark.table(f"{db}.t"), [(1, "a;b")] * 2)


@pytest.mark.parametrize("stage", [stage_csv, stage_json])
def test_staging_preserves_schema_and_does_not_overwrite(spark, frame, tmp_path, stage):
    schema = "day date, `at, exactly` timestamp_ntz, amount decimal(18,2), share double, ok boolean"
    rows = [
        (
            date(1, 1, 1),
            datetime(2023, 3, 12, 2, 30, 0, 1),
            Decimal("-0.10"),
            0.1,
            True,
        ),
        (None,) * 5,
    ] * 2
    references = [
        stage(frame(batch, schema), str(tmp_path), "daily__00:00+00:00", "../a/b")
        for batch in (rows, [])
    ]
    assert read_staged(spark, references[0]).schema == frame([], schema).schema
    assert_rows_equal(read_staged(spark, references[0]), rows)
    assert_rows_equal(read_staged(spark, references[1]), [])


@pytest.mark.parametrize("stage", [stage_csv, stage_json])
def test_staging_round_trips_single_column_of_edge_case_strings(
    spark, frame, tmp_path, stage
):
    rows = [(text,) for text in [None, *EDGE_CASE_TEXTS]]
    assert_rows_equal(
        read_staged(
            spark, stage(frame(rows, "text string"), str(tmp_path), "run", "step")
        ),
        rows,
    )


@pytest.mark.parametrize("stage", [stage_csv, stage_json])
@given(rows=st.lists(st.tuples(CELL_STRATEGY, CELL_STRATEGY), min_size=30))
def test_staging_round_trips_arbitrary_strings(spark, frame, tmp_path, stage, rows):
    assert_rows_equal(
        read_staged(
            spark,
            stage(frame(rows, "a string, b string"), str(tmp_path), "run", "step"),
        ),
        rows,
    )


def test_read_staged_rejects_invalid_or_missing_references(spark, tmp_path):
    with pytest.raises(ValueError, match="not a staging reference"):
        read_staged(spark, str(tmp_path / "data.xml"))
    with pytest.raises(FileNotFoundError):
        read_staged(spark, str(tmp_path / "data.csv"))


def test_valid_step_values_round_trip(spark, any_dir):
    kind_by_type = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    expected = []
    for row in read_rows(any_dir, "task_values"):
        try:
            kind = kind_by_type.get(type(json.loads(row["payload"])), "number")
        except (TypeError, ValueError):
            continue
        expected.append(
            (row["value_id"], row["run_id"], row["task_id"], kind, row["payload"])
        )
    staged = stage_values_json(spark, any_dir)
    assert_rows_equal(staged.drop("reference"), expected)
    assert staged.select("reference").distinct().count() == len(expected)


def test_values_from_multiple_staged_batches_load_by_reference(
    spark, frame, db, tmp_path
):
    values = frame(
        [(1, "run#1", "a/b", at(), "9" * 50), (2, "run#1", "a/b", at(), '{"cut":')],
        TASK_VALUES,
    )
    first, second = (
        stage_values(values, str(tmp_path / "staged"), f"{db}.rejected", "run")
        for _ in range(2)
    )
    assert_rows_equal(
        load_staged_values(first.union(second)).select("value_id", "payload"),
        [(1, "9" * 50)] * 2,
    )
    references = frame(
        first.union(second).select("reference").collect(), "reference string"
    )
    assert get_physical_plan(load_staged_values(references)).count("ReadSchema") == 1
    assert_rows_equal(
        spark.table(f"{db}.rejected").select("value_id", "reason"),
        [(2, "invalid_json")],
    )
    with pytest.raises(Exception, match="Nothing is staged under"):
        load_staged_values(
            first.withColumn("reference", concat("reference", lit("0")))
        ).collect()


def test_append_text_does_not_modify_existing_files(spark, frame, tmp_path):
    append_text(
        frame([("first\r\nsecond",), (None,)], "text string").coalesce(1),
        "text",
        str(tmp_path),
    )
    existing_files = {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in tmp_path.glob("*.txt")
    }
    append_text(frame([("",)], "text string"), "text", str(tmp_path))
    assert {
        path: (path.stat().st_mtime_ns, path.read_bytes()) for path in existing_files
    } == existing_files
    assert_rows_equal(scan_text(spark, str(tmp_path)), [("first",), ("second",), ("",)])
    content_by_path = dict(scan_text(spark, [str(tmp_path)], whole=True).collect())
    assert content_by_path == {
        f"file:{path}": path.read_bytes().decode() for path in tmp_path.glob("*.txt")
    }


def test_byte_order_marks_and_reserved_partition_values_round_trip(
    spark, frame, tmp_path
):
    bom_rows = [
        (name, f"\N{BYTE ORDER MARK}{'x' * n}")
        for name in ("a", "b")
        for n in range(30)
    ]
    rows = [
        *bom_rows,
        ("lone", "\N{BYTE ORDER MARK}"),
        ("a", "plain"),
        ("__HIVE_DEFAULT_PARTITION__", "x"),
        ("", "y"),
    ]
    append_text(
        frame(rows, "dataset string, text string"), "text", str(tmp_path), by="dataset"
    )
    assert_rows_equal(scan_text(spark, str(tmp_path), by="dataset"), rows)


def test_each_non_empty_route_gets_a_partition_directory(frame, tmp_path):
    n = col("n")
    routed = write_routes(
        frame([(1,), (None,)], "n int"),
        [(n < 0, "unused"), (n > 0, "007")],
        "rest",
        f"{tmp_path}/r",
    )
    assert_rows_equal(routed, [(1, "007"), (None, "rest")])
    assert {path.name for path in (tmp_path / "r").glob("route=*")} == {
        "route=007",
        "route=rest",
    }


def test_restart_reruns_only_incomplete_branches(spark, frame, db):
    def raise_connection_error():
        raise ConnectionError

    with pytest.raises(ConnectionError):
        load_branches(
            spark,
            {"a": lambda: frame([(1,)], "n int"), "b": raise_connection_error},
            f"{db}.load",
        )
    branches = {
        "a": raise_connection_error,
        "b": lambda: frame([("x",)], "text string"),
        "c": None,
    }
    assert_rows_equal(
        load_branches(spark, branches, f"{db}.load"), [("a", 1, None), ("b", None, "x")]
    )
