"""Next-year spend prediction for existing customers."""

from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expm1,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tallymill.functions.money import log_amount, safe_divide
from tallymill.jobs.orders import MIN_TOTAL, Threshold
from tallymill.models.cases import ALL_FEATURES, BASIC_FEATURES, build_yearly_features
from tallymill.models.training import fit_regressor, held_for_training
from tallymill.session import run_concurrently

ACCURACY_SCHEMA = "model_name string, cases bigint, correct bigint, accuracy double"

# About ln(10^26), the largest total that the money types hold.
_MAX_LOG_AMOUNT = 60


class HighValueModel(NamedTuple):
    """A fitted model of the probability that a customer's annual spend exceeds the threshold."""

    name: str
    pipeline: PipelineModel

    def score(
        self, reporting: DataFrame, year: int, min_total: Threshold = MIN_TOTAL
    ) -> DataFrame:
        """Return each existing customer's predicted `probability` and actual `high_value` label for `year`."""
        return self.pipeline.transform(build_yearly_features(reporting, year)).select(
            "customer_id",
            (col("spend") > min_total).alias("high_value"),
            lit(self.name).alias("model_name"),
            F.round("prediction", 6).alias("probability"),
        )


def train_and_select_model(
    reporting: DataFrame,
    training_year: int,
    model_dir: str,
    min_total: Threshold = MIN_TOTAL,
) -> HighValueModel:
    """Train three candidate models on `training_year` and select the most accurate on the following year.

    Saves all accuracy metrics and the best model to `model_dir`. Use `load_best_model` to reload it.
    """
    spark = reporting.sparkSession
    logistic = partial(
        GeneralizedLinearRegression, family="binomial", regParam=1e-3, tol=1e-4
    )
    candidates = {
        "model_a": (BASIC_FEATURES, logistic()),
        "model_b": (ALL_FEATURES, logistic()),
        "model_c": (
            ALL_FEATURES,
            RandomForestRegressor(
                numTrees=20, maxDepth=5, minInstancesPerNode=20, seed=0
            ),
        ),
    }
    label = (col("spend") > min_total).cast("double")
    with held_for_training(
        build_yearly_features(reporting, training_year).withColumn("label", label),
        "customer_id",
    ) as train_df:
        fitted = run_concurrently(
            spark,
            *[partial(fit_regressor, train_df, *spec) for spec in candidates.values()],
        )
    models = dict(zip(candidates, fitted, strict=True))

    validation_df = build_yearly_features(reporting, training_year + 1).withColumn(
        "label", label
    )
    _evaluate_models(models, validation_df).write.parquet(f"{model_dir}/accuracies")
    best_name = _get_best_model_name(spark, model_dir)
    models[best_name].save(f"{model_dir}/chosen")
    return HighValueModel(best_name, models[best_name])


def load_best_model(spark: SparkSession, model_dir: str) -> HighValueModel:
    """Load the fitted model that `train_and_select_model` saved to `model_dir`."""
    return HighValueModel(
        _get_best_model_name(spark, model_dir),
        PipelineModel.load(f"{model_dir}/chosen"),
    )


def read_accuracies(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read each candidate's validation-year accuracy, as saved by `train_and_select_model`."""
    return spark.read.schema(ACCURACY_SCHEMA).parquet(f"{model_dir}/accuracies")


def predict_spend(reporting: DataFrame, year: int) -> DataFrame:
    """Return each customer's `predicted_spend` and `actual_spend` for `year`, training on the previous year.

    The model is linear on the log scale, so it predicts a typical amount and is robust to very large orders.
    """
    labelled_df = build_yearly_features(reporting, year - 1).withColumn(
        "label", log_amount(col("spend"))
    )
    with held_for_training(labelled_df, "customer_id") as train_df:
        model = fit_regressor(
            train_df, ALL_FEATURES, LinearRegression(solver="normal", regParam=0.01)
        )
    predicted = F.round(
        expm1(least(greatest("prediction", lit(0)), lit(_MAX_LOG_AMOUNT))), 2
    )
    scored = model.transform(build_yearly_features(reporting, year))
    return scored.select(
        "customer_id",
        col("spend").alias("actual_spend"),
        predicted.alias("predicted_spend"),
    )


def _evaluate_models(models: dict[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Compute every model's accuracy in a single pass, treating a probability above 0.5 as positive."""
    for name, model in models.items():
        is_correct = (col("prediction") > 0.5).cast("double") == col("label")
        df = model.transform(df).select(*df.columns, is_correct.alias(name))
    metrics = [
        struct(
            lit(name).alias("model_name"),
            count("*").alias("cases"),
            count_if(name).alias("correct"),
            safe_divide(count_if(name), count("*")).alias("accuracy"),
        )
        for name in models
    ]
    return df.agg(array(metrics).alias("results")).select(inline("results"))


def _get_best_model_name(spark: SparkSession, model_dir: str) -> str:
    return max(
        read_accuracies(spark, model_dir).select("correct", "model_name").collect()
    ).model_name
