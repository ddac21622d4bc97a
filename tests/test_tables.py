"""Tests for creating and safely modifying catalog tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tallymill.operators.merge import Merge
from tallymill.sources.filesystem import temporary_folder
from tallymill.sources.scratch import get_shared_folder, stored_briefly
from tallymill.sources.table_upkeep import compact_table, list_superseded_folders
from tallymill.sources.table_writes import (
    Batch,
    append_columns,
    append_table,
    last_batch_number,
    merge_into_table,
    rewrite_table,
)
from tallymill.sources.tables import (
    describe_table,
    ensure_table,
    register_external_table,
    replace_table,
    save_table,
    temp_scope,
)
from tests.compare import assert_rows_equal, collect_row_counts
from tests.stops import run_with_injected_failures

SCHEMA = "id int, name string, day date"
DAYS = [date(2023, 1, 1), date(2023, 1, 2), None]
ROWS = [(n, "old", DAYS[n % 3]) for n in range(6)]


@pytest.fixture(params=["plain", "partitioned", "linked", "managed"])
def table(request, spark, frame, db, tmp_path) -> str:
    """Create a table containing `ROWS`, parametrized over the layouts that support writes."""
    name = f"{db}.orders"
    if request.param == "linked":
        frame(ROWS, SCHEMA).write.parquet(str(tmp_path / "given"))
        register_external_table(spark, name, str(tmp_path / "given"), SCHEMA)
    elif request.param == "managed":
        frame(ROWS, SCHEMA).write.saveAsTable(name)
    else:
        ensure_table(
            spark,
            name,
            SCHEMA,
            partition_by=["day"] if request.param == "partitioned" else [],
        )
        append_table(frame(ROWS, SCHEMA), name)
    return name


def list_table_names(spark, db) -> set[str]:
    return {
        table.name for table in spark.catalog.listTables(db) if not table.isTemporary
    }


def test_ensure_table_preserves_rows_and_replace_table_drops_them(spark, table):
    ensure_table(spark, table, "other int")
    assert_rows_equal(spark.table(table), ROWS)
    replace_table(spark, table, "other int")
    assert (spark.table(table).columns, spark.table(table).count()) == (["other"], 0)


def test_save_table_can_overwrite_its_source(spark, table):
    assert_rows_equal(
        save_table(spark.table(table).agg(F.sum("id").alias("total")), table), [(15,)]
    )


def test_interrupted_append_is_idempotent(spark, frame, table):
    new_rows = [(n, "new", DAYS[n % 2]) for n in range(4)]
    run_with_injected_failures(
        lambda: append_table(frame(new_rows, SCHEMA), table, Batch("load"))
    )
    append_table(frame(new_rows, SCHEMA), table, Batch("load"))
    assert_rows_equal(spark.table(table), ROWS + new_rows)


def test_append_removes_staging_folder_and_writes_no_file_when_empty(spark, frame, db):
    name = f"{db}.orders"
    append_table(frame(ROWS, SCHEMA), name, create=SCHEMA)
    files = spark.table(name).inputFiles()
    append_table(frame([], SCHEMA), name, Batch("load", 7))
    assert (spark.table(name).inputFiles(), last_batch_number(spark, name, "load")) == (
        files,
        7,
    )
    table_dir = Path(describe_table(spark, name).location.removeprefix("file:"))
    assert not any(path.is_dir() for path in table_dir.iterdir())


def test_interrupted_merge_is_idempotent_and_loses_no_rows(spark, frame, table):
    source = frame([(0, "moved", None), (None, "no key", date(2024, 1, 1))], SCHEMA)

    def merge() -> None:
        assert spark.table(table).count() >= len(ROWS)
        merge_into_table(source, table, Merge(["id"], ["name"]), Batch("run"))

    run_with_injected_failures(merge)
    merge()
    assert_rows_equal(
        spark.table(table),
        [(0, "moved", DAYS[0]), *ROWS[1:], (None, "no key", date(2024, 1, 1))],
    )


def test_batch_progress_is_tracked_per_writer(spark, frame, db):
    name = f"{db}.log"
    ensure_table(spark, name, "n int")
    # Spark redacts properties that look like credentials; "secret token" is a dummy writer name chosen to match.
    for n, batch in enumerate(
        [Batch("a", 3), Batch("a", 2), Batch("secret token", 1), Batch("a", 4)]
    ):
        append_table(frame([(n,)], "n int"), name, batch)
    assert_rows_equal(spark.table(name), [(0,), (2,), (3,)])
    assert [
        last_batch_number(spark, name, writer) for writer in ("a", "secret token", "c")
    ] == [4, 1, None]


def test_failed_merge_leaves_table_unchanged(spark, frame, table):
    with pytest.raises(Exception, match="Repeated key"):
        merge_into_table(
            frame([(9, "a", None)] * 2, SCHEMA),
            table,
            Merge(["id"], ["name"]),
            Batch("run"),
        )
    assert_rows_equal(spark.table(table), ROWS)
    assert last_batch_number(spark, table, "run") is None


def test_merge_rewrites_only_changed_partitions(spark, frame, db):
    name = f"{db}.orders"
    frame(ROWS, SCHEMA).write.partitionBy("day").saveAsTable(name)

    def get_files_by_id() -> dict:
        return dict(spark.table(name).select("id", input_file_name()).collect())

    files_before = get_files_by_id()
    merge_into_table(
        frame([(0, "old", None), (2, "moved", None)], SCHEMA),
        name,
        Merge(["id"], ["name"]),
    )
    assert {
        row_id
        for row_id, file in get_files_by_id().items()
        if file != files_before[row_id]
    } == {2, 5}


def test_merge_can_move_all_rows_out_of_partition(spark, frame, table):
    merge_into_table(
        frame([(0, None, DAYS[1]), (3, None, None)], SCHEMA),
        table,
        Merge(["id"], ["day"]),
    )
    assert_rows_equal(
        spark.table(table),
        [(0, "old", DAYS[1]), (3, "old", None), *ROWS[1:3], *ROWS[4:]],
    )


def test_writes_do_not_modify_external_source_files(spark, frame, db, tmp_path):
    source_dir = tmp_path / "given"
    frame(ROWS, SCHEMA).write.parquet(str(source_dir))
    contents_before = {path: path.read_bytes() for path in source_dir.rglob("*")}
    register_external_table(spark, f"{db}.t", str(source_dir), SCHEMA)
    for _ in range(2):
        append_table(frame(ROWS, SCHEMA), f"{db}.t")
    rewrite_table(spark, f"{db}.t", lambda df: df.filter("id = 0"))
    assert_rows_equal(spark.table(f"{db}.t"), ROWS[:1] * 3)
    assert {
        path: path.read_bytes() for path in source_dir.rglob("*")
    } == contents_before


def test_table_persists_and_enforces_not_null_constraints(spark, frame, db):
    name = f"{db}.logins"
    ensure_table(spark, name, "note string, password string not null")
    assert describe_table(spark, name).required_columns == ["password"]
    with pytest.raises(Exception, match="Null in required columns: password"):
        append_table(
            frame(
                [(None, ""), ("x", None)], "note string, password string"
            ).repartition(2),
            name,
        )
    assert spark.table(name).isEmpty()


def test_append_columns_matches_by_name_and_casts_types(spark, frame, table):
    source = frame(
        [("1/2/2023", "7", "ignored")] * 2, "DAY string, id string, extra string"
    )
    append_columns(source, table, ["id", "day"])
    assert_rows_equal(spark.table(table), ROWS + [(7, None, date(2023, 1, 2))] * 2)
    for missing_column in ("extra", "name"):
        with pytest.raises(
            ValueError, match=f"lacks the columns \\['{missing_column}'\\]"
        ):
            append_columns(source, table, ["id", missing_column])


def test_temp_scope_drops_only_unnamed_tables_on_failure(spark, frame, db):
    df = frame(ROWS, SCHEMA)
    with pytest.raises(ZeroDivisionError), temp_scope(spark, db) as scope:
        intermediate_df = scope.materialize(df)
        scope.materialize(intermediate_df, f"{db}.kept")
        assert len(list_table_names(spark, db)) == 2
        raise ZeroDivisionError
    assert list_table_names(spark, db) == {"kept"}
    assert collect_row_counts(spark.table(f"{db}.kept")) == collect_row_counts(df)


def test_shared_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert Path(get_shared_folder(spark)) == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_temporary_copy_is_removed_on_failure(spark, frame):
    with pytest.raises(ZeroDivisionError), stored_briefly(
        frame(ROWS, SCHEMA), "brief"
    ) as temp_df:
        assert_rows_equal(temp_df, ROWS)
        assert list(Path(get_shared_folder(spark)).glob("*/brief-*"))
        raise ZeroDivisionError
    assert not list(Path(get_shared_folder(spark)).glob("*/brief-*"))


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("keep me")
    with temporary_folder(spark, f"{tmp_path}/") as folder:
        Path(folder).mkdir()
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_compaction_preserves_rows_and_writer_progress(spark, frame, table):
    for batch_id in range(3):
        append_table(frame(ROWS, SCHEMA).repartition(6), table, Batch("load", batch_id))
    file_count_before = len(spark.table(table).inputFiles())
    compact_table(spark, table)
    assert_rows_equal(spark.table(table), ROWS * 4)
    assert len(spark.table(table).inputFiles()) <= len(DAYS) < file_count_before
    assert last_batch_number(spark, table, "load") == 2


def test_only_unreferenced_folders_are_superseded(spark, frame, db):
    name = f"{db}.orders"
    ensure_table(spark, name, SCHEMA, partition_by=["day"])
    append_table(frame(ROWS, SCHEMA), name)
    append_table(frame(ROWS[:1], SCHEMA), name)
    assert list_superseded_folders(spark, name) == []
    files_before = " ".join(spark.table(name).inputFiles())
    compact_table(spark, name)
    versions = [
        folder.rpartition("/")[2] for folder in list_superseded_folders(spark, name)
    ]
    assert len(versions) == 2
    assert all(version in files_before for version in versions)
