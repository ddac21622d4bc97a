"""Tests for user-defined SQL and pandas transforms. The SQL injection string is synthetic test data."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tallymill.operators.transforms import pandas_transform, sql_transform
from tallymill.session import with_settings
from tallymill.sources.tables import save_table
from tests.compare import assert_rows_equal


def test_sql_transforms_chain_over_dataframes_and_tables_with_bound_parameters(
    spark, frame, db
):
    save_table(
        frame([(1, "it's"), (2, "x' OR 'a'='a")], "id int, name string"), f"{db}.people"
    )
    filtered = sql_transform(
        spark,
        "SELECT * FROM {t} WHERE name = :name",
        {"name": "x' OR 'a'='a"},
        t=f"{db}.people",
    )
    assert_rows_equal(
        sql_transform(spark, "SELECT id * 10 FROM {step}", step=filtered), [(20,)]
    )


def test_row_wise_transform_can_reorder_columns(frame):
    df = frame([(1,), (None,)], "n bigint")
    doubled = pandas_transform(
        df, lambda pdf: pdf.assign(twice=pdf["n"] * 2), "twice bigint, n bigint"
    )
    assert_rows_equal(doubled, [(2, 1), (None, None)])


@pytest.mark.parametrize("many_groups", [False, True])
def test_grouped_transform_receives_complete_groups(spark, many_groups):
    def count_by_key(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby("key", dropna=False).size().rename("size").reset_index()

    df = spark.range(1000).select(when(col("id") >= 300, col("id") % 70).alias("key"))
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = pandas_transform(
            df, count_by_key, "key bigint, size bigint", ["key"], many_groups
        )
        assert_rows_equal(result, [(None, 300), *[(key, 10) for key in range(70)]])


@pytest.mark.parametrize(
    ("transform", "message"),
    [
        (
            lambda pdf: pdf.rename(columns={"n": "m"}),
            r"returned the columns \['m'\], not \['n'\]",
        ),
        (lambda pdf: pdf.assign(n="many"), "does not fit its schema"),
        (lambda pdf: pdf.assign(n=0.5), "does not fit its schema"),
        (lambda pdf: pdf["n"], "must return a pandas DataFrame"),
    ],
)
def test_invalid_transform_output_raises_descriptive_error(frame, transform, message):
    with pytest.raises(Exception, match=message):
        pandas_transform(frame([(1,)], "n int"), transform, "n int", ["n"]).collect()
