"""Tests that models beat simple baselines on holdout periods, avoid data leakage, and handle tiny inputs."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import avg, coalesce, col, lit, when

from tallymill.models import next_year, tiers
from tallymill.models.customer_type import predict_customer_types
from tallymill.models.order_anomalies import score_order_lines
from tallymill.models.order_forecast import forecast_daily_orders
from tallymill.models.segments import segment_customers
from tallymill.plans import predictions
from tallymill.plans.workspace import read_input, read_inputs
from tallymill.schemas import CUSTOMER_ACCOUNTS, ORDER_FEED, REPORTING_ORDERS
from tests.compare import assert_rows_equal, collect_row_counts
from tests.frames import at, read_rows


@pytest.fixture
def reporting(spark, data_dir):
    return read_input(spark, data_dir, "reporting_orders")


def make_purchases_df(frame, rows):
    """Build a reporting orders DataFrame from `(customer, date, amount)` tuples."""
    return frame(
        [(c, None, None, day, Decimal(amount), None) for c, day, amount in rows],
        REPORTING_ORDERS,
    )


def perturb_future_rows(reporting, cutoff_date: date):
    is_future = coalesce(col("purchase_date") >= cutoff_date, lit(False))
    future_df = reporting.where(is_future & (col("amount") > 200)).withColumn(
        "amount", -col("amount")
    )
    return future_df.union(reporting.where(~is_future))


def compute_2022_spend(data_dir: str) -> dict:
    rows = [
        (r["customer_id"], r["purchase_date"], r["amount"])
        for r in read_rows(data_dir, "reporting_orders")
    ]
    rows = [row for row in rows if None not in row]
    spend = {customer: 0 for customer, day, _ in rows if day.year < 2022}
    for customer, day, amount in rows:
        if day.year == 2022 and customer in spend:
            spend[customer] += amount
    return spend


def to_log_scale(amounts):
    return np.log1p(np.maximum(amounts.astype(float), 0))


def test_best_model_meets_min_auc_and_reloads_without_retraining(
    spark, reporting, data_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    scored_df = next_year.train_and_select_model(reporting, 2020, model_dir).score(
        reporting, 2022
    )
    expected_labels = [
        (customer, spend > 300)
        for customer, spend in compute_2022_spend(data_dir).items()
    ]
    assert_rows_equal(scored_df.select("customer_id", "high_value"), expected_labels)

    scored_pdf = scored_df.toPandas()
    positives = scored_pdf.high_value.sum()
    negatives = (~scored_pdf.high_value).sum()
    u_statistic = (
        scored_pdf.probability.rank()[scored_pdf.high_value].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.7
    assert scored_pdf.probability.between(0, 1).all()

    accuracies = (
        next_year.read_accuracies(spark, model_dir)
        .select("accuracy", "model_name")
        .collect()
    )
    assert len(accuracies) == 3
    assert set(scored_pdf.model_name) == {max(accuracies).model_name}
    assert collect_row_counts(
        next_year.load_best_model(spark, model_dir).score(reporting, 2022)
    ) == collect_row_counts(scored_df)

    perturbed_df = perturb_future_rows(reporting, date(2022, 1, 1))
    rescored_df = next_year.train_and_select_model(
        perturbed_df, 2020, str(tmp_path / "again")
    ).score(perturbed_df, 2022)
    assert collect_row_counts(rescored_df.drop("high_value")) == collect_row_counts(
        scored_df.drop("high_value")
    )


def test_spend_prediction_beats_mean_baseline_without_leakage(reporting, data_dir):
    predicted_df = next_year.predict_spend(reporting, 2022)
    assert_rows_equal(
        predicted_df.drop("predicted_spend"), compute_2022_spend(data_dir).items()
    )
    predicted_pdf = predicted_df.toPandas()
    actual = to_log_scale(predicted_pdf.actual_spend)
    assert np.sqrt(
        np.mean((actual - to_log_scale(predicted_pdf.predicted_spend)) ** 2)
    ) <= 0.93 * actual.std(ddof=0)
    rerun_df = next_year.predict_spend(
        perturb_future_rows(reporting, date(2022, 1, 1)), 2022
    )
    assert collect_row_counts(rerun_df.drop("actual_spend")) == collect_row_counts(
        predicted_df.drop("actual_spend")
    )


def test_order_forecast_beats_recent_mean_without_leakage(reporting, data_dir):
    start_date = date(2022, 10, 1)
    daily_counts = Counter(
        row["purchase_date"] for row in read_rows(data_dir, "reporting_orders")
    )
    forecast_df = forecast_daily_orders(reporting, start_date)
    assert_rows_equal(
        forecast_df.drop("forecast_orders"),
        [(d, daily_counts[d]) for d in (start_date + timedelta(n) for n in range(56))],
    )
    forecast_pdf = forecast_df.toPandas()
    recent_mean = np.mean(
        [daily_counts[start_date - timedelta(n)] for n in range(1, 57)]
    )
    mae = (forecast_pdf.forecast_orders - forecast_pdf.actual_orders).abs().mean()
    assert mae <= 0.9 * (recent_mean - forecast_pdf.actual_orders).abs().mean()
    rerun_df = forecast_daily_orders(
        perturb_future_rows(reporting, start_date), start_date
    )
    assert collect_row_counts(rerun_df.drop("actual_orders")) == collect_row_counts(
        forecast_df.drop("actual_orders")
    )


@pytest.mark.parametrize(
    "history",
    [
        [("a", date(2021, 5, 5), 10)],
        [("a", date(1, 1, 1), 10), ("a", date(2022, 9, 30), 10)],
        [
            ("a", date(2019, 1, 1), 1),
            ("b", date(2019, 1, 1), 1),
            ("a", date(2020, 1, 1), 999),
        ],
        [
            ("a", date(2020, 1, 1), 1),
            ("b", date(2020, 1, 1), 1),
            ("a", date(2021, 1, 1), 999),
        ],
        [
            (c, date(year, 3, 3), amount)
            for c, amount in (("a", -5), ("b", 10**15))
            for year in range(2019, 2023)
        ],
    ],
)
def test_predictions_are_finite_with_minimal_history(frame, tmp_path, history):
    purchases_df = make_purchases_df(frame, history)
    results = [
        next_year.train_and_select_model(purchases_df, 2020, str(tmp_path / "model"))
        .score(purchases_df, 2022)
        .toPandas()
        .probability,
        next_year.predict_spend(purchases_df, 2022).toPandas().predicted_spend,
        forecast_daily_orders(purchases_df, date(2022, 10, 1))
        .toPandas()
        .forecast_orders,
    ]
    assert all(
        len(values) and np.isfinite(values).all() and (values >= 0).all()
        for values in results
    )


@pytest.mark.parametrize(
    "plan",
    [
        predictions.train_and_choose_model,
        predictions.predict_next_year_spend,
        predictions.forecast_daily_orders,
    ],
)
def test_predictions_are_finite_on_edge_case_data(spark, odd_dir, plan):
    predicted = plan(spark, odd_dir).toPandas().iloc[:, -1]
    assert len(predicted) and np.isfinite(predicted).all() and (predicted >= 0).all()


def test_type_prediction_beats_majority_class_baseline(spark, data_dir):
    predicted_pdf = predictions.predict_customer_type(spark, data_dir).toPandas()
    customer_ids = {
        row["customer_id"] for row in read_rows(data_dir, "customer_accounts")
    } - {None}
    assert sorted(predicted_pdf.customer_id) == sorted(customer_ids)
    labeled_pdf = predicted_pdf.dropna(subset="known_type")
    assert set(predicted_pdf.predicted_type) <= set(labeled_pdf.known_type)
    baseline_accuracy = labeled_pdf.known_type.value_counts(normalize=True).max()
    assert (
        labeled_pdf.known_type == labeled_pdf.predicted_type
    ).mean() >= baseline_accuracy + 0.01


def test_type_prediction_has_no_label_leakage(spark, frame, odd_dir):
    accounts_df = frame(
        [(f"C{n}", "x" * (n + 1), f"Only {n} ") for n in range(12)], CUSTOMER_ACCOUNTS
    )
    predicted_pdf = predict_customer_types(
        accounts_df, *read_inputs(spark, odd_dir, "order_feed")
    ).toPandas()
    assert (
        set(predicted_pdf.predicted_type)
        <= set(predicted_pdf.known_type)
        == {f"only {n}" for n in range(12)}
    )
    assert (predicted_pdf.known_type != predicted_pdf.predicted_type).all()


def test_type_prediction_learns_every_class_from_any_customer_name(frame):
    rows = [
        (f"C{n}", name, f"t{n % 51}")
        for n in range(51 * 12)
        for name in (f"a sign{n % 51}", "zeta")
    ]
    predicted_pdf = predict_customer_types(
        frame(rows, CUSTOMER_ACCOUNTS), frame([], ORDER_FEED)
    ).toPandas()
    assert (predicted_pdf.known_type == predicted_pdf.predicted_type).all()


@pytest.mark.parametrize("only_type", [None, "retail"])
def test_type_prediction_is_constant_with_at_most_one_class(frame, only_type):
    accounts_df = frame([("a", "A", only_type), ("b", None, None)], CUSTOMER_ACCOUNTS)
    predicted_df = predict_customer_types(accounts_df, frame([], ORDER_FEED))
    assert_rows_equal(
        predicted_df, [("a", only_type, only_type), ("b", None, only_type)]
    )


def test_type_prediction_handles_missing_names_and_orders(frame):
    accounts_df = frame(
        [("a", None, "retail"), ("b", "", "public"), ("c", "7", None)],
        CUSTOMER_ACCOUNTS,
    )
    predicted = [
        row.predicted_type
        for row in predict_customer_types(accounts_df, frame([], ORDER_FEED)).collect()
    ]
    assert len(predicted) == 3
    assert set(predicted) <= {"retail", "public"}


def test_segments_are_compact_and_match_nearest_centroid(spark, any_dir):
    customers_pdf = predictions.customer_segments(spark, any_dir).toPandas()
    features = np.column_stack(
        [
            np.log1p(customers_pdf.orders),
            to_log_scale(customers_pdf.total_amount),
            customers_pdf.idle_days,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(customers_pdf.segment)) == list(range(5))
    centroids = np.array(
        [features[customers_pdf.segment == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == customers_pdf.segment) >= 0.95
    assert (
        squared_distances[np.arange(len(features)), customers_pdf.segment].sum()
        <= 0.35 * (features**2).sum()
    )
    assert customers_pdf.idle_days.min() == 0


@pytest.mark.parametrize("different", [1, 3, 5])
def test_few_distinct_feature_vectors_get_one_segment_each(frame, different):
    rows = [
        (f"c{n}", date(2022, 1, 1), 10 ** (n if n < different else 0))
        for n in range(500)
    ]
    segments = (
        segment_customers(make_purchases_df(frame, rows))
        .select("total_amount", "segment")
        .distinct()
        .collect()
    )
    assert len(segments) == len({row.segment for row in segments}) == different


def test_tier_projection_matches_observed_transition_probabilities(spark, any_dir):
    spend_by_customer = defaultdict(dict)
    for row in read_rows(any_dir, "reporting_orders"):
        if (
            row["customer_id"] is not None
            and row["purchase_date"]
            and 2019 <= row["purchase_date"].year <= 2022
        ):
            yearly_spend, year = (
                spend_by_customer[row["customer_id"]],
                row["purchase_date"].year,
            )
            yearly_spend[year] = yearly_spend.get(year, 0) + (row["amount"] or 0)
    transitions, tier_counts = defaultdict(list), Counter()
    for yearly_spend in spend_by_customer.values():
        tier_history = [
            (
                ("high" if yearly_spend[y] > 300 else "low")
                if y in yearly_spend
                else "idle"
            )
            for y in range(min(yearly_spend), 2023)
        ]
        tier_counts[tier_history[-1]] += 1
        for tier, next_tier in zip(tier_history, tier_history[1:], strict=False):
            transitions[tier].append(next_tier)

    projected = {
        row[:2]: row.customers
        for row in predictions.customer_tier_projection(spark, any_dir).collect()
    }
    for year in range(2023, 2033):
        tier_counts = {
            to_tier: sum(
                n * transitions[t].count(to_tier) / len(transitions[t])
                for t, n in tier_counts.items()
            )
            for to_tier in tiers.TIERS
        }
        assert {tier: projected[year, tier] for tier in tiers.TIERS} == pytest.approx(
            tier_counts
        )


def test_tier_without_observed_transitions_retains_customers(frame):
    transitions = tiers.count_tier_transitions(
        make_purchases_df(frame, [("a", date(2022, 1, 1), 301)]), 2019, 2022
    )
    assert_rows_equal(
        tiers.forecast_tier_counts(transitions, 2022, 1),
        [(2023, "high", 1), (2023, "low", 0), (2023, "idle", 0)],
    )


def test_anomaly_scoring_uses_per_customer_baselines(frame, at_any_size):
    order_dates = [
        date(2020, 1, 6) + timedelta(weeks=n, days=n % 2) for n in range(150)
    ]
    base_amounts = {"corner shop": 200, "factory": 20_000, "sleeper": 200}
    weekly_orders = [
        (c, day, a + a * (n % 5) // 20)
        for c, a in base_amounts.items()
        for n, day in enumerate(order_dates)
    ]
    history_df = make_purchases_df(frame, weekly_orders)
    lines = {
        "usual": ("corner shop", "11/21/2022", 210),
        "usual, though large": ("factory", "11/21/2022", 21_000),
        "too large": ("corner shop", "11/21/2022", 21_000),
        "huge refund": ("corner shop", "11/28/2022", -21_000),
        "after a long silence": ("sleeper", "11/21/2023", 210),
        "new customer": ("stranger", "11/21/2022", 500),
        "blank": (None, "soon", None),
    }
    feed_df = frame(
        [(n, at(), label, *line) for n, (label, line) in enumerate(lines.items())],
        ORDER_FEED,
    )
    expected_anomalies = {"too large", "huge refund", "after a long silence"}
    scored_df = score_order_lines(feed_df, history_df).select(
        "order_id", "needs_review"
    )
    assert_rows_equal(
        scored_df, [(label, label in expected_anomalies) for label in lines]
    )


def test_anomaly_scoring_flags_injected_outliers_in_sample_feed(
    spark, reporting, data_dir
):
    is_injected = (col("line_id") % 100 == 0) & (col("amount") > 150)
    feed_df = read_input(spark, data_dir, "order_feed")
    perturbed_df = feed_df.withColumn(
        "amount", when(is_injected, 300).otherwise(1) * col("amount")
    )
    scored_df = score_order_lines(perturbed_df, reporting).join(
        feed_df.select("line_id", is_injected.alias("planted")), "line_id"
    )
    review_rates = dict(
        scored_df.groupBy("planted").agg(avg(col("needs_review").cast("int"))).collect()
    )
    assert scored_df.count() == feed_df.count()
    assert review_rates[True] > 0.95
    assert review_rates[False] < 0.02
