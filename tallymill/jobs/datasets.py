"""Append producer updates to tenant datasets and trigger a consumer run once both of its inputs have changed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from tallymill.functions.dates import epoch_micros, interval_literal
from tallymill.operators.barrier import all_sources_ready
from tallymill.operators.ordered import in_order
from tallymill.operators.ranking import max_row_per_key
from tallymill.operators.skew import HotKeys, find_hot_keys, lookup_join
from tallymill.schemas import DATASET_UPDATES
from tallymill.sources.table_writes import append_distinct, append_missing
from tallymill.sources.tables import ensure_table

# The two datasets that a tenant's consumer reads.
FILE_A, FILE_B = CONSUMER_INPUTS = ("file_a", "file_b")

# Maximum delay between an update and its notification before streaming consumers drop it as late.
ALLOWED_DELAY = timedelta(hours=1)

CONSUMER_RUNS_SCHEMA = (
    "tenant_id bigint, cycle bigint, ready_at timestamp_ntz, "
    "a_updates bigint, b_updates bigint, a_chars bigint, b_chars bigint"
)


def deduplicate_updates(updates: DataFrame, *columns: str) -> DataFrame:
    """Return one row per update with its id and `columns`. Redeliveries are exact duplicate rows."""
    return updates.select("update_id", *columns).distinct()


def append_new_updates(updates: DataFrame, datasets_table: str) -> None:
    """Append the updates that are not yet in the datasets table. Existing rows are never rewritten."""
    ensure_table(updates.sparkSession, datasets_table, DATASET_UPDATES)
    append_distinct(updates, datasets_table, keys=["update_id"])


def record_consumer_runs(
    spark: SparkSession, datasets_table: str, runs_table: str
) -> DataFrame:
    """Record the consumer runs that have become due since each tenant's last one, and return all runs."""
    ensure_table(spark, runs_table, CONSUMER_RUNS_SCHEMA)
    append_missing(
        spark,
        runs_table,
        lambda recorded_runs: compute_due_consumer_runs(
            spark.table(datasets_table), recorded_runs
        ),
    )
    return spark.table(runs_table)


def compute_due_consumer_runs(
    datasets: DataFrame, recorded_runs: DataFrame
) -> DataFrame:
    """Return the runs due after `recorded_runs`, with cumulative update and character counts for both datasets.

    Recorded runs are immutable: an update dated before one triggers no run, though later runs do include it.
    """
    hot = find_hot_keys(datasets, ["tenant_id"])
    last_runs = max_row_per_key(
        recorded_runs.select("tenant_id", "cycle", "ready_at"), ["tenant_id"], ["cycle"]
    )
    sizes = datasets.select(
        "tenant_id", "dataset", "updated_at", F.length("payload").alias("chars")
    )
    updates = lookup_join(
        sizes,
        last_runs.toDF("tenant_id", "last_cycle", "last_ready_at"),
        ["tenant_id"],
        hot=hot,
    )
    is_prior = coalesce(col("updated_at") <= col("last_ready_at"), lit(False))
    measures = _split_measure_by_input("updates", lit(1)) | _split_measure_by_input(
        "chars", col("chars")
    )

    runs = _find_ready_times(updates.filter(~is_prior), hot, **measures)
    prior_aggs = [
        F.max("last_cycle").alias("cycle"),
        *[F.sum(value).alias(name) for name, value in measures.items()],
    ]
    prior_totals = (
        updates.filter(is_prior)
        .groupBy("tenant_id")
        .agg(struct(*prior_aggs).alias("earlier"))
    )
    running_totals = {
        name: col(name) + zeroifnull(f"earlier.{name}") for name in ("cycle", *measures)
    }
    return (
        lookup_join(runs, prior_totals, ["tenant_id"], hot=hot)
        .withColumns(running_totals)
        .drop("earlier")
    )


def get_consumer_wait_status(updates: DataFrame) -> DataFrame:
    """Return each tenant's consumer run count, the updates pending since its last run, and the input it `waits_for`."""
    hot = find_hot_keys(updates, ["tenant_id"])
    last_runs = (
        _find_ready_times(updates, hot)
        .groupBy("tenant_id")
        .agg(count("*").alias("cycles"), F.max("ready_at").alias("last_ready_at"))
    )
    is_pending = coalesce(col("updated_at") > col("last_ready_at"), lit(True))
    waits_for = (
        when(col("pending_a") > 0, FILE_B)
        .when(col("pending_b") > 0, FILE_A)
        .otherwise("both")
    )
    return (
        lookup_join(
            deduplicate_updates(updates, "tenant_id", "dataset", "updated_at"),
            last_runs,
            ["tenant_id"],
            hot=hot,
        )
        .groupBy("tenant_id", zeroifnull("cycles").alias("cycles"), "last_ready_at")
        .agg(
            count_if(is_pending & (col("dataset") == FILE_A)).alias("pending_a"),
            count_if(is_pending & (col("dataset") == FILE_B)).alias("pending_b"),
        )
        .withColumn("waits_for", waits_for)
    )


def is_late(allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Return whether an update's notification was received more than `allowed_delay` after its event time."""
    return col("received_at") > col("updated_at") + interval_literal(allowed_delay)


def summarize_delivery_delays(
    updates: DataFrame, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Return the `updates`, `redeliveries` and `late` counts and the maximum delay per received day and dataset.

    The streaming consumers drop late updates, so this shows how many they lose at a given `allowed_delay`.
    """
    delay_seconds = (
        epoch_micros(col("received_at")) - epoch_micros(col("updated_at"))
    ) / 1_000_000
    return (
        updates.groupBy("update_id", "dataset", "updated_at", "received_at")
        .agg(count("*").alias("notices"))
        .groupBy(col("received_at").cast("date").alias("received_day"), "dataset")
        .agg(
            count("*").alias("updates"),
            F.sum(col("notices") - 1).alias("redeliveries"),
            count_if(is_late(allowed_delay)).alias("late"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def match_next_updates(updates: DataFrame, tolerance: timedelta) -> DataFrame:
    """Match each `is_first` update to its tenant's next non-`is_first` update, from zero to `tolerance` later.

    This forward as-of join scans the updates in reverse time order, carrying the last candidate seen. A range
    join would instead pair every update of a high-volume tenant with all others in its time range.
    """
    is_first = col("is_first")
    reverse_order = {
        "_time": -epoch_micros(col("updated_at")),
        "_side": is_first,
        "_id": bitwise_not("update_id"),
    }
    deduplicated = deduplicate_updates(
        updates, "tenant_id", "updated_at", "is_first"
    ).withColumns(reverse_order)
    candidate = when(~is_first, struct("update_id", "updated_at"))
    hot = find_hot_keys(updates, ["tenant_id"])
    with_next = (
        in_order(deduplicated, ["tenant_id"], list(reverse_order), hot)
        .previous(next=candidate)
        .frame()
    )
    matched_update = when(
        col("next.updated_at") <= col("updated_at") + interval_literal(tolerance),
        col("next"),
    )
    return with_next.filter(is_first).select(
        col("update_id").alias("a_update_id"),
        "tenant_id",
        col("updated_at").alias("a_updated_at"),
        matched_update["update_id"].alias("b_update_id"),
        matched_update["updated_at"].alias("b_updated_at"),
    )


def chunk_datasets_by_update(
    updates: DataFrame, part_chars: int = 1 << 24
) -> DataFrame:
    """Split each dataset's text, in append order, into chunks of about `part_chars` at update boundaries.

    Concatenating a dataset's `content` in `part` order gives its full text. Row and task sizes do not grow
    with the dataset, so use this for datasets that are too large for `assemble_datasets`.
    """
    dataset_keys = ["tenant_id", "dataset"]
    sort_columns = ["updated_at", "update_id"]
    payloads = deduplicate_updates(
        updates, *dataset_keys, "updated_at", "payload"
    ).fillna({"payload": ""})
    # Give every update a weight of at least 1 so that long runs of empty updates are also chunked.
    weight = greatest(F.length("payload"), lit(1))
    with_offsets = (
        in_order(
            payloads, dataset_keys, sort_columns, find_hot_keys(updates, dataset_keys)
        )
        .totals(end=weight)
        .frame()
    )
    part = call_function("div", col("end") - weight, lit(part_chars))
    return with_offsets.groupBy(*dataset_keys, part.alias("part")).agg(
        count("*").alias("updates"),
        F.sum(F.length("payload")).alias("chars"),
        _concat_in_order("payload", *sort_columns).alias("content"),
    )


def chunk_datasets_fixed_size(updates: DataFrame, part_chars: int) -> DataFrame:
    """Split each dataset's text into chunks of exactly `part_chars` code points; only the last may be shorter.

    `part_no` starts at 1, and empty text yields one empty chunk. Unlike `chunk_datasets_by_update`, this splits
    within updates, so chunk size is bounded regardless of update size.
    """
    if part_chars < 1:
        raise ValueError("A part must hold at least one character")
    dataset_keys = ["tenant_id", "dataset"]
    sort_columns = ["updated_at", "update_id"]
    length = F.length("payload")
    payloads = deduplicate_updates(
        updates, *dataset_keys, "updated_at", "payload"
    ).fillna({"payload": ""})
    with_offsets = (
        in_order(
            payloads, dataset_keys, sort_columns, find_hot_keys(updates, dataset_keys)
        )
        .totals(end=length)
        .frame()
    )

    start_offset = when(length > 0, col("end") - length).otherwise(0)
    remaining_capacity = (part_chars - start_offset % part_chars).cast("int")
    overflow_slices = regexp_extract_all(
        substr("payload", remaining_capacity + 1), lit(f"(?s).{{1,{part_chars}}}+"), 0
    )
    slices = posexplode(
        array_prepend(overflow_slices, left("payload", remaining_capacity))
    ).alias("step", "cut")
    first_part = call_function("div", start_offset, lit(part_chars)) + 1
    return (
        with_offsets.select(
            *dataset_keys, *sort_columns, first_part.alias("first_part"), slices
        )
        .groupBy(*dataset_keys, (col("first_part") + col("step")).alias("part_no"))
        .agg(
            F.sum(F.length("cut")).alias("chars"),
            _concat_in_order("cut", *sort_columns).alias("content"),
        )
    )


def assemble_datasets(updates: DataFrame) -> DataFrame:
    """Return each dataset's full text in one row, as seen by a consumer that reads the whole file.

    `chunk_datasets_by_update` sorts and concatenates in parallel; the final step only combines finished chunks.
    Spark limits a single value to 2 GB, so larger datasets must be read in chunks.
    """
    return (
        chunk_datasets_by_update(updates)
        .groupBy("tenant_id", "dataset")
        .agg(
            F.sum("updates").alias("updates"),
            F.sum("chars").alias("chars"),
            _concat_in_order("content", "part").alias("content"),
        )
    )


def _find_ready_times(
    updates: DataFrame, hot: HotKeys, **measures: Column
) -> DataFrame:
    return all_sources_ready(
        updates, "tenant_id", "dataset", "updated_at", CONSUMER_INPUTS, hot, **measures
    )


def _split_measure_by_input(measure: str, value: Column) -> dict[str, Column]:
    dataset = col("dataset")
    return {
        f"a_{measure}": when(dataset == FILE_A, value),
        f"b_{measure}": when(dataset == FILE_B, value),
    }


def _concat_in_order(text_column: str, *sort_columns: str) -> Column:
    non_empty = when(col(text_column) != "", struct(*sort_columns, text_column))
    return array_join(sort_array(collect_list(non_empty))[text_column], "")
