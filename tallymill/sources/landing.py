"""Read files from a landing folder without assuming a common schema.

Spark's built-in readers skip empty files and names that start with an underscore or a dot. Ingestion must account
for every delivered file, so the tasks open the files directly.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    xxhash64,
    zeroifnull,
)

from tallymill.sources import filesystem
from tallymill.sources.scratch import materialize
from tallymill.sources.task_storage import resolve_filesystem

# Success markers and checksum files that Hadoop writes alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc", re.DOTALL)
_SCAN_BYTES = 64 << 10
_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us")}
)


@dataclass(frozen=True)
class LandingFolder:
    """All files under `folder`, each identified by `(file_id, file_path, arrived_at)`.

    By default, `arrived_at` is the modification time and `file_id` is a hash of the path and that time. An optional
    `manifest` with one row per `file_name` (relative to the folder) can override both.
    """

    spark: SparkSession
    folder: str
    manifest: DataFrame | None = None
    part_bytes: int = 16 << 20

    def parts(self) -> DataFrame:
        """Read each file as one or more independently parseable splits of about `part_bytes`.

        A split's `content` contains only complete lines. A `continued` split is prefixed with the file's header
        (its first line), and `skipped_lines` is the number of lines between the header and the split's own lines.
        """
        folder = filesystem.qualify_path(self.spark, self.folder)
        listing = _list_files(folder)
        files_df = self.spark.createDataFrame(
            listing, "file_name string, size bigint, modified timestamp_ntz"
        )
        start_offsets = sequence(
            lit(0), greatest(col("size") - 1, lit(0)), lit(self.part_bytes)
        )
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            sum(listing["size"].to_pylist()) // self.part_bytes,
        )
        ranges_df = self._identified(files_df, folder).withColumn(
            "start", explode(start_offsets)
        )
        ranges_df = ranges_df.withColumn("end", col("start") + self.part_bytes)

        def repartition_and_read(
            df: DataFrame, column_ddl: str, read_fn: Callable
        ) -> DataFrame:
            return _read_ranges(
                df.repartition(num_tasks, "file_name", "start"),
                folder,
                column_ddl,
                read_fn,
            )

        preceding_window = (
            Window.partitionBy("file_name")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        line_counts_df = repartition_and_read(
            ranges_df, "line_ends bigint", _count_line_ends
        )
        offsets_df = line_counts_df.withColumn(
            "skipped_lines", zeroifnull(F.sum("line_ends").over(preceding_window))
        )
        splits_df = repartition_and_read(
            offsets_df, "content binary", _read_split
        ).select(
            "file_id",
            "file_path",
            "arrived_at",
            (col("start") > 0).alias("continued"),
            "skipped_lines",
            make_valid_utf8(col("content").cast("string")).alias("content"),
        )
        # Materialize so that downstream plans have size statistics and no longer depend on the source files.
        return materialize(splits_df, "landed")

    def _identified(self, files_df: DataFrame, folder: str) -> DataFrame:
        files_df = files_df.withColumn(
            "file_path", concat(lit(f"{folder}/"), "file_name")
        )
        defaults = {
            "file_id": xxhash64("file_path", "modified"),
            "arrived_at": col("modified"),
        }
        if self.manifest is None:
            return files_df.withColumns(defaults)
        joined_df = files_df.join(
            self.manifest.select("file_name", *defaults), "file_name", "left"
        )
        return joined_df.withColumns(
            {name: coalesce(name, value) for name, value in defaults.items()}
        )


def _list_files(folder: str) -> pa.Table:
    fs, root = resolve_filesystem(folder)
    files = [
        {
            "file_name": file.path.removeprefix(f"{root}/"),
            "size": file.size,
            "modified": file.mtime_ns // 1000,
        }
        for file in fs.get_file_info(arrow_fs.FileSelector(root, recursive=True))
        if file.is_file and not _METADATA_FILE_PATTERN.fullmatch(file.base_name)
    ]
    return pa.Table.from_pylist(files, _LISTING_SCHEMA)


def _read_ranges(
    ranges_df: DataFrame, folder: str, column_ddl: str, read_fn: Callable
) -> DataFrame:
    """Add a column holding `read_fn(file, start, end)` for each byte range. `column_ddl` gives its name and type."""
    name, sql_type = column_ddl.split()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder)
        for batch in batches:
            for row_index, row in enumerate(
                batch.select(["file_name", "start", "end"]).to_pylist()
            ):
                with fs.open_input_file(f"{root}/{row['file_name']}") as file:
                    value = read_fn(file, row["start"], row["end"])
                yield batch.slice(row_index, 1).append_column(name, pa.array([value]))

    return ranges_df.mapInArrow(
        read_partition, ranges_df.withColumn(name, lit(None).cast(sql_type)).schema
    )


def _count_line_ends(file: pa.NativeFile, start: int, end: int) -> int:
    """Count the non-header lines that start in a byte range. Return 0 for the last range, whose count is unused."""
    offset = max(start - 1, 0)
    return (
        file.read_at(end - 1 - offset, offset).count(b"\n") if end < file.size() else 0
    )


def _read_split(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the lines that start in a byte range, prepending the header if it is not among them."""
    line_start = _find_next_line_start(file, start, limit=end)
    if line_start >= min(end, file.size()):
        return b""
    header = (
        file.read_at(_find_next_line_start(file, 1, limit=line_start), 0)
        if start
        else b""
    )
    return header + file.read_at(
        _find_next_line_start(file, end, limit=file.size()) - line_start, line_start
    )


def _find_next_line_start(file: pa.NativeFile, position: int, limit: int) -> int:
    """Return the first line start at or after `position`, or an offset >= `limit` if there is none before `limit`."""
    if position == 0:
        return 0
    for offset in range(position - 1, min(limit, file.size()), _SCAN_BYTES):
        if (newline_index := file.read_at(_SCAN_BYTES, offset).find(b"\n")) >= 0:
            return offset + newline_index + 1
    return limit
