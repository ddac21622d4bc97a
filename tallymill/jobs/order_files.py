"""Parse, validate and load order CSV files, whose layout and quality vary by sender.

The input normally has one row per delivered file, so every file is parsed against its own header and no
shuffle is needed to colocate a file's lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    every,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    some,
    struct,
    transform,
    when,
)

from tallymill.functions.csv_text import split_fields, split_lines, unquote
from tallymill.functions.dates import parse_timestamp
from tallymill.functions.money import AMOUNT_TYPE, sum_amounts
from tallymill.functions.text import ascii_lower, concat_true_names
from tallymill.jobs.orders import FEED_SORT_COLUMNS, with_parsed_date
from tallymill.operators.columns import with_column_evaluated_once
from tallymill.operators.ranking import max_row_per_key
from tallymill.operators.sizes import repartition_for_parallelism
from tallymill.operators.skew import lookup_join
from tallymill.session import run_concurrently
from tallymill.sources.landing import LandingFolder
from tallymill.sources.scratch import stored_briefly
from tallymill.sources.table_writes import Batch, append_table

# Required columns of every order file, and the types they are loaded as.
FILE_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "purchase_date": "string",
    "amount": AMOUNT_TYPE,
}

# Sort key that defines the arrival order of lines across files.
FILE_SORT_COLUMNS = ("arrived_at", "file_id", "line_no")

_FILE_KEY_COLUMNS = ("file_id", "file_path", "arrived_at")
_LINEAGE_SCHEMA = (
    "file_id bigint, file_path string, arrived_at timestamp_ntz, line_no bigint"
)
LOADED_LINES_SCHEMA = ", ".join(
    [_LINEAGE_SCHEMA, *(f"{name} {type_}" for name, type_ in FILE_COLUMNS.items())]
)
QUARANTINED_LINES_SCHEMA = f"{_LINEAGE_SCHEMA}, problem string, raw_text string"
FILE_RECEIPTS_SCHEMA = (
    "file_id bigint, file_path string, outcome string, "
    "good_lines bigint, bad_lines bigint, matched bigint, inserted bigint"
)

_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def parse_order_files(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its parsed values or, if invalid, its `problem` and `raw_text`.

    The problem is 'header' if the file's header is invalid, 'fields' for malformed quoting or a wrong number
    of fields, or 'amount'. A rejected file also gets a row for line 1, with 'header' or 'empty'.
    """
    return drop_valid_headers(validate_order_files(files))


def validate_order_files(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse files like `parse_order_files`, but keep line 1 of every file, valid or not, and `passthrough_columns`."""
    with_layout = with_column_evaluated_once(
        _with_header(files), "layout", _parse_header_layout()
    )
    return _validate_lines(
        _explode_lines(with_layout, *_FILE_KEY_COLUMNS, *passthrough_columns, "layout"),
        passthrough_columns,
    )


def validate_landed_files(landing: LandingFolder) -> DataFrame:
    """Run `validate_order_files` on a landing folder, applying the same rules regardless of file size."""
    lines = validate_order_files(landing.parts(), "continued", "skipped_lines")
    original_lines = lines.filter(~col("continued") | (col("line_no") > 1))
    return original_lines.withColumn(
        "line_no", col("line_no") + col("skipped_lines")
    ).drop("continued", "skipped_lines")


def drop_valid_headers(validated: DataFrame) -> DataFrame:
    """Drop valid header rows from `validate_order_files` output, giving the result of `parse_order_files`."""
    return validated.filter((col("line_no") > 1) | col("problem").isNotNull())


def build_file_receipts(
    validated: DataFrame, source: DataFrame, reporting: DataFrame
) -> DataFrame:
    """Return each file's `outcome`, valid and invalid line counts, and matched and inserted counts for `source`.

    The outcome is 'loaded', 'empty' or 'bad_header'. `reporting` is the table before `source` is merged into it.
    """
    is_data = col("line_no") > 1
    problem = col("problem")
    outcome = when(some(problem == "empty"), "empty").when(
        some(problem == "header"), "bad_header"
    )
    file_stats = validated.groupBy("file_id", "file_path").agg(
        outcome.otherwise("loaded").alias("outcome"),
        count_if(is_data & problem.isNull()).alias("good_lines"),
        count_if(is_data & problem.isNotNull()).alias("bad_lines"),
    )
    target_keys = reporting.select("order_id", lit(True).alias("known")).distinct()
    joined = lookup_join(
        source.select("file_id", "line_no", "order_id").distinct(),
        target_keys,
        ["order_id"],
    )
    merge_counts = joined.groupBy("file_id").agg(
        count("known").alias("matched"),
        count_if(col("known").isNull()).alias("inserted"),
    )
    return file_stats.join(merge_counts, "file_id", "left").fillna(
        0, ["matched", "inserted"]
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines from `parse_order_files` that passed validation."""
    return parsed.filter(col("problem").isNull()).drop("problem", "raw_text")


def quarantine_invalid_lines(parsed: DataFrame, table: str, batch: Batch) -> None:
    """Append the rejected files and lines from `parse_order_files` to a quarantine table."""
    append_table(
        parsed.filter(col("problem").isNotNull()),
        table,
        batch,
        create=QUARANTINED_LINES_SCHEMA,
    )


def load_order_files(
    files: DataFrame, lines_table: str, quarantine_table: str, run_id: str
) -> DataFrame:
    """Append valid lines to `lines_table`, quarantine invalid ones, and return all data lines in both tables."""
    spark = files.sparkSession
    with stored_briefly(parse_order_files(files), "order-lines") as parsed:
        run_concurrently(
            spark,
            lambda: quarantine_invalid_lines(parsed, quarantine_table, Batch(run_id)),
            lambda: append_table(
                filter_valid_lines(parsed),
                lines_table,
                Batch(run_id),
                create=LOADED_LINES_SCHEMA,
            ),
        )
    lines = spark.table(lines_table).unionByName(
        spark.table(quarantine_table), allowMissingColumns=True
    )
    return lines.filter(col("line_no") > 1).select(
        "file_id", "line_no", *FILE_COLUMNS, "problem"
    )


def audit_order_files(files: DataFrame) -> DataFrame:
    """Return each file's `verdict` ('ok', 'empty' or 'bad_header') and control totals for reconciling a load."""
    is_data = col("line_no") > 1
    problem = col("problem")
    status = when(some(problem == "empty"), "empty").when(
        some(problem == "header"), "bad_header"
    )
    return (
        validate_order_files(files)
        .groupBy("file_id", "file_path")
        .agg(
            status.otherwise("ok").alias("verdict"),
            count_if(is_data).alias("data_lines"),
            count_if(is_data & problem.isNull()).alias("good_lines"),
            sum_amounts("amount").alias("amount"),
        )
    )


def compare_with_feed(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Check whether each order in the files is also in the feed with the same values.

    The order's latest line on each side is used, and dates are parsed before comparison. The `outcome` is
    'not_in_feed', 'same' or 'different', in which case `differences` lists the mismatched columns.
    """
    compare_columns = ("customer_id", "purchase_date", "amount")

    def get_latest_versions(
        lines: DataFrame, sort_columns: Sequence[str], alias: str
    ) -> DataFrame:
        keyed = lines.dropna(subset="order_id").select(
            "order_id", *sort_columns, *compare_columns
        )
        latest = with_parsed_date(max_row_per_key(keyed, ["order_id"], sort_columns))
        return latest.select(
            "order_id", struct(*sort_columns, *compare_columns).alias(alias)
        )

    file_orders = get_latest_versions(
        filter_valid_lines(parse_order_files(files)), FILE_SORT_COLUMNS, "filed"
    )
    joined = file_orders.join(
        get_latest_versions(feed, FEED_SORT_COLUMNS, "fed"), "order_id", "left"
    )
    in_feed = col("fed").isNotNull()
    differences = concat_true_names(
        {
            name: in_feed & ~equal_null(f"filed.{name}", f"fed.{name}")
            for name in compare_columns
        }
    )
    outcome = (
        when(~in_feed, "not_in_feed")
        .when(differences.isNull(), "same")
        .otherwise("different")
    )
    lineage_columns = ("order_id", "filed.file_id", "filed.line_no", "fed.line_id")
    return joined.select(
        *lineage_columns, outcome.alias("outcome"), differences.alias("differences")
    )


def infer_file_schemas(files: DataFrame) -> DataFrame:
    """Return the column name and the narrowest type that fits all its values, per file and header position.

    The types are 'empty', 'integer', 'decimal', 'date' and 'string'. Malformed lines are excluded.
    """
    lines = _explode_lines(
        _with_header(files).withColumn("width", array_size("header")),
        "file_id",
        "width",
    )
    cells = lines.filter(
        (col("line") != "") & (array_size("fields") == col("width"))
    ).select(
        "file_id",
        (col("line_no") == 1).alias("is_name"),
        posexplode("fields").alias("index", "field"),
    )
    cells = cells.withColumn("value", unquote(col("field")))
    value = col("value")
    is_header = col("is_name")
    type_checks = {
        "integer": value.rlike(r"\A-?[0-9]{1,18}\z"),
        "decimal": value.rlike(r"\A-?[0-9]++(\.[0-9]++)?\z"),
        "date": parse_timestamp(value).isNotNull(),
    }
    column_stats = (
        cells.filter(is_header | (value != ""))
        .groupBy("file_id", (col("index") + 1).alias("position"))
        .agg(
            lower(F.max(when(is_header, value))).alias("column_name"),
            count_if(~is_header).alias("filled"),
            *[
                every(is_header | check).alias(type_)
                for type_, check in type_checks.items()
            ],
        )
    )
    candidates = [
        when(col("filled") == 0, "empty"),
        *[when(col(type_), type_) for type_ in type_checks],
    ]
    return column_stats.withColumn(
        "inferred_type", coalesce(*candidates, lit("string"))
    ).drop(*type_checks)


def _with_header(files: DataFrame) -> DataFrame:
    """Add each file's `lines` and `header` names; the header is null if line 1 is empty or has malformed quoting."""
    with_lines = with_column_evaluated_once(
        repartition_for_parallelism(files),
        "lines",
        split_lines(coalesce("content", lit(""))),
    )
    first_line = nullif(get("lines", 0), lit(""))
    return with_column_evaluated_once(
        with_lines, "header", transform(split_fields(first_line), unquote)
    )


def _explode_lines(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each file into one row per `line`, with its `line_no` and `fields`."""
    lines = files.select(
        *passthrough_columns, posexplode("lines").alias("index", "line")
    )
    return _with_fields(
        lines.withColumn("line_no", (col("index") + 1).cast("bigint")).drop("index")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Keep line 1 and all later non-empty lines, and split them into `fields`."""
    header_and_data = lines.filter((col("line_no") == 1) | (col("line") != ""))
    return with_column_evaluated_once(
        header_and_data, "fields", split_fields(col("line"))
    )


def _parse_header_layout() -> Column:
    """Parse a file's header into column positions, the expected field count, and any `problem`."""
    names = transform("header", ascii_lower)
    matched_names = array_sort(F.filter(names, lambda name: name.isin(*FILE_COLUMNS)))
    problem = when(coalesce("content", lit("")) == "", "empty").when(
        ~matched_names.eqNullSafe(lit(sorted(FILE_COLUMNS))), "header"
    )
    positions = [
        (array_position(names, name) - 1).cast("int").alias(name)
        for name in FILE_COLUMNS
    ]
    return struct(
        *positions, array_size("header").alias("width"), problem.alias("problem")
    )


def _validate_lines(lines: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Parse each line's `fields` using its file's `layout`, or set `problem` if validation fails."""
    raw_values = {
        name: unquote(get("fields", col("layout")[name])) for name in FILE_COLUMNS
    }
    is_data = col("line_no") > 1
    problem = coalesce(
        "layout.problem",
        when(~array_size("fields").eqNullSafe(col("layout.width")), "fields"),
        when(
            is_data & (col("amount") != "") & ~col("amount").rlike(_AMOUNT_PATTERN),
            "amount",
        ),
    )
    validated = lines.withColumns(raw_values).withColumn("problem", problem)
    is_valid = is_data & col("problem").isNull()
    typed_values = [
        when(is_valid & (col(name) != ""), col(name)).try_cast(type_).alias(name)
        for name, type_ in FILE_COLUMNS.items()
    ]
    raw_text = when(col("problem").isNotNull(), col("line")).alias("raw_text")
    return validated.select(
        *_FILE_KEY_COLUMNS,
        *passthrough_columns,
        "line_no",
        *typed_values,
        "problem",
        raw_text,
    )
