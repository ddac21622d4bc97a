"""Pass results between pipeline steps through shared storage.

Staging writes to `<root>/run=<run>/step=<step>/<unique id>.<format>` and returns that path as the
reference. The reference alone is enough to read back the same schema and values.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.functions.json_text import NO_SIZE_LIMITS
from tallymill.schemas import Schema
from tallymill.sources import filesystem
from tallymill.sources.csv_files import DIALECT, MICROSECOND_FORMATS, RECORDS_PER_FILE
from tallymill.sources.filesystem import path_segment
from tallymill.sources.scratch import empty_dataframe

_LAYOUT_FILE = "_layout.json"
_JSON_OPTIONS = {
    **MICROSECOND_FORMATS,
    **NO_SIZE_LIMITS,
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}


def new_reference(root: str, run_id: str, step: str, file_format: str) -> str:
    """Generate a unique staging path."""
    return f"{root}/{path_segment('run', run_id)}/{path_segment('step', step)}/{uuid.uuid4().hex}.{file_format}"


def stage_csv(df: DataFrame, root: str, run_id: str, step: str) -> str:
    """Stage a flat DataFrame as CSV with a header."""
    return stage_at(df, new_reference(root, run_id, step, "csv"))


def stage_json(df: DataFrame, root: str, run_id: str, step: str) -> str:
    """Stage a DataFrame as JSON Lines, which supports nested columns."""
    return stage_at(df, new_reference(root, run_id, step, "json"))


def stage_at(df: DataFrame, reference: str) -> str:
    """Stage a DataFrame at a path from `new_reference`. Fail if the path already exists."""
    file_format = _get_file_format(reference)
    if file_format == "csv":
        # A random null marker cannot collide with a real string value, even in a single-column table.
        options = {
            **DIALECT,
            "header": "true",
            "nullValue": f"null-{uuid.uuid4().hex[:16]}",
        }
    else:
        options = _JSON_OPTIONS
    df.write.options(**options, maxRecordsPerFile=RECORDS_PER_FILE).save(
        reference, file_format
    )
    metadata = {"schema": df.schema.jsonValue(), "options": options}
    filesystem.write_note(
        df.sparkSession, f"{reference}/{_LAYOUT_FILE}", json.dumps(metadata)
    )
    return reference


def read_staged(spark: SparkSession, reference: str) -> DataFrame:
    """Read a staged dataset using its saved schema and options."""
    file_format = _get_file_format(reference)
    metadata_path = f"{reference}/{_LAYOUT_FILE}"
    if not filesystem.exists(spark, metadata_path):
        raise FileNotFoundError(f"Nothing complete is staged under {reference}")
    metadata = json.loads(filesystem.read_text_file(spark, metadata_path))
    schema = StructType.fromJson(metadata["schema"])
    return spark.read.options(**metadata["options"]).load(
        reference, file_format, schema
    )


def read_staged_json(
    spark: SparkSession, references: Sequence[str], schema: Schema
) -> DataFrame:
    """Read any number of staged JSON datasets that share a known schema in a single scan."""
    if not references:
        return empty_dataframe(spark, schema)
    return spark.read.options(**_JSON_OPTIONS).load(list(references), "json", schema)


def _get_file_format(reference: str) -> str:
    file_format = reference.rpartition(".")[2]
    if file_format not in ("csv", "json"):
        raise ValueError(f"{reference} is not a staging reference")
    return file_format
