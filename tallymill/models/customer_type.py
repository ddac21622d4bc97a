"""Customer type classification from name and order features."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_set,
    count,
    crc32,
    desc,
    explode_outer,
    flatten,
    get,
    lit,
    log,
    nullifzero,
    pmod,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from tallymill.functions.money import log_amount
from tallymill.functions.text import fold
from tallymill.operators.routing import union_branches
from tallymill.session import run_concurrently
from tallymill.sources.scratch import materialize

# Size of the name feature vector. Each token is hashed twice, so two tokens rarely collide on both features.
_NAME_FEATURES = 1 << 12
_WORD_HASHES = 16 * _NAME_FEATURES

_BEHAVIOUR_FEATURES = ("has_orders", "orders", "mean_amount", "largest_amount")


def predict_customer_types(
    customers: DataFrame, feed: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Return each customer's lowercased `known_type` and a `predicted_type` to impute or validate it.

    Predictions are out-of-fold: each fold is scored by a model trained on the others. A customer's own
    label never leaks into its prediction, so a mismatch suggests that the known type may be wrong.
    """
    features = _build_customer_features(customers, feed).withColumn(
        "fold", pmod(xxhash64("customer_id"), lit(num_folds))
    )
    df = materialize(features, "customers")
    type_counts = df.dropna(subset="known_type").groupBy("known_type").count()
    types = [
        row.known_type
        for row in type_counts.orderBy(desc("count"), "known_type").collect()
    ]
    if len(types) < 2:
        only_type = lit(types[0] if types else None).cast("string")
        return df.select("customer_id", "known_type", only_type.alias("predicted_type"))

    hashing_tf = HashingTF(
        inputCol="words", outputCol="name", numFeatures=_NAME_FEATURES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["name", *_BEHAVIOUR_FEATURES], outputCol="features"
    )
    label = nullifzero(array_position(lit(types), col("known_type"))) - 1
    cases = assembler.transform(hashing_tf.transform(df)).withColumn("label", label)
    predictions = run_concurrently(
        df.sparkSession, *[partial(_predict_fold, cases, n) for n in range(num_folds)]
    )
    predicted_type = get(lit(types), col("prediction").cast("int")).alias(
        "predicted_type"
    )
    return union_branches(*predictions).select(
        "customer_id", "known_type", predicted_type
    )


def _build_customer_features(customers: DataFrame, feed: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(fold(col("customer_name")), lit(r"[\p{L}\p{N}]+"), 0)
    # Hash into a fixed range to bound the collected set for customers with many names.
    hashes = transform(
        tokens,
        lambda token: array(
            xxhash64(token) % _WORD_HASHES, crc32(token) % _WORD_HASHES
        ),
    )
    name_features = (
        customers.dropna(subset="customer_id")
        .withColumn("word", explode_outer(flatten(hashes)))
        .groupBy("customer_id")
        .agg(
            F.max(fold(col("type"))).alias("known_type"),
            collect_set("word").alias("words"),
        )
    )
    log_order_amount = log_amount(col("amount"))
    behaviour_features = feed.groupBy("customer_id").agg(
        lit(1.0).alias("has_orders"),
        log(count("*")).alias("orders"),
        avg(when(log_order_amount > 0, log_order_amount)).alias("mean_amount"),
        F.max(log_order_amount).alias("largest_amount"),
    )
    return name_features.join(behaviour_features, "customer_id", "left").fillna(
        0.0, list(_BEHAVIOUR_FEATURES)
    )


def _predict_fold(cases: DataFrame, fold_no: int) -> DataFrame:
    holdout_df = cases.filter(col("fold") == fold_no)
    train_df = cases.filter((col("fold") != fold_no) & col("label").isNotNull())
    if train_df.isEmpty():
        return holdout_df.withColumn("prediction", lit(0.0))
    # Disable standardization so that regularization keeps rare tokens from dominating the prediction.
    classifier = LogisticRegression(
        family="multinomial", regParam=1e-3, standardization=False, maxIter=20
    )
    return classifier.fit(train_df).transform(holdout_df)
