"""ML jobs on snapshots: purchase model training and evaluation, and customer segmentation."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from daybreak import files
from daybreak.errors import QualityError
from daybreak.functions.times import (
    RunDate,
    as_run_date,
    date_label,
    format_run_dates,
    day_number,
)
from daybreak.models import purchase
from daybreak.models.purchase import HORIZON_DAYS, PurchaseModel
from daybreak.models.segments import find_segments
from daybreak.operators.cleaning import clean, parse_valid_rows
from daybreak.operators.statistics import compute_cumulative_gains, compute_feature_auc
from daybreak.plans.defaults import SCORING_DATE, TRAINING_DATE
from daybreak.plans.features import build_snapshots, feature_snapshot
from daybreak.schema import ORDERS
from daybreak.scratch import new_scratch_path
from daybreak.sources import Source, read_tables
from daybreak.storage.outputs import replacing_partitions

log = logging.getLogger(__name__)


def labelled_snapshots(
    spark: SparkSession,
    source: Source,
    run_dates: Iterable[RunDate] = (TRAINING_DATE,),
    strict: bool = False,
) -> DataFrame:
    """Build validated training snapshots labelled with ``bought`` (ordered in the following week).

    If the order data ends before that week does, the labels are censored and miss buyers. This
    logs a warning, or with ``strict`` raises a ``QualityError``.
    """
    raw_tables = read_tables(spark, source)
    dates = format_run_dates(run_dates)
    if censored_dates := purchase.find_censored_dates(
        parse_valid_rows(raw_tables[ORDERS], ORDERS), dates
    ):
        message = f"the orders do not cover the week after {', '.join(censored_dates)}"
        if strict:
            raise QualityError(message)
        log.warning(message)
    snapshots = build_snapshots(raw_tables, dates).rows
    return purchase.with_labels(snapshots, clean(raw_tables[ORDERS], ORDERS), dates)


def purchase_model_scores(
    spark: SparkSession,
    source: Source,
    training_date: RunDate = TRAINING_DATE,
    run_date: RunDate = SCORING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Train the purchase model, save it, and score a later snapshot with the saved model.

    Writes the model to ``models/training_date=<date>`` and scores to ``scores/run_date=<date>``.
    ``bought`` is the ground-truth label, included for evaluation; it does not affect the score.
    """
    root = output or new_scratch_path(spark, "purchase")
    model_path = files.join(
        root, "models", f"training_date={date_label(training_date)}"
    )
    fit_result, scoring_df = _prepare_model_and_snapshot(
        spark, source, training_date, run_date
    )
    fit_result.model.save(spark, model_path)

    score = PurchaseModel.load(spark, model_path).score()
    scores = scoring_df.select(
        "customer_id", "run_date", score.alias("score"), "bought"
    )
    scores_path = files.join(root, "scores")
    with replacing_partitions(spark, scores_path) as staging_path:
        scores.write.parquet(staging_path, partitionBy="run_date")
    stored = spark.read.schema(scores.schema).parquet(scores_path)
    return stored.filter(col("run_date") == date_label(run_date)).select(
        *scores.columns
    )


def explain_purchase_scores(
    spark: SparkSession,
    source: Source,
    training_date: RunDate = TRAINING_DATE,
    run_date: RunDate = SCORING_DATE,
    top: int = 3,
) -> DataFrame:
    """Return the top positive and negative feature contributions to each customer's score."""
    fit_result, scoring_df = _prepare_model_and_snapshot(
        spark, source, training_date, run_date
    )
    return purchase.explain(fit_result.model, scoring_df, top)


def purchase_model_coefficients(
    spark: SparkSession, source: Source, training_date: RunDate = TRAINING_DATE
) -> DataFrame:
    """Return the purchase odds ratio for a unit increase in each log-transformed feature.

    The result is empty unless the training data contains both buyers and non-buyers.
    """
    labelled = labelled_snapshots(spark, source, [training_date])
    fit_result = purchase.fit(purchase.build_training_examples(labelled))
    odds_ratios = fit_result.model.terms(spark).select(
        "term", exp("weight").alias("odds_ratio")
    )
    return odds_ratios.filter(lit(fit_result.is_informed))


def purchase_model_gains(
    spark: SparkSession,
    source: Source,
    training_date: RunDate = TRAINING_DATE,
    run_date: RunDate = SCORING_DATE,
) -> DataFrame:
    """Compute cumulative gains: the following week's buyers captured at each score percentile.

    The result is empty unless the training data contains both buyers and non-buyers.
    """
    fit_result, scoring_df = _prepare_model_and_snapshot(
        spark, source, training_date, run_date
    )
    return compute_cumulative_gains(
        scoring_df.filter(lit(fit_result.is_informed)).withColumn(
            "score", fit_result.model.score()
        )
    )


def purchase_model_backtest(
    spark: SparkSession,
    source: Source,
    training_date: RunDate = TRAINING_DATE,
    weeks: int = 8,
) -> DataFrame:
    """Run a walk-forward backtest on weekly snapshots, training each fold only on prior weeks."""
    start_date = as_run_date(training_date)
    run_dates = format_run_dates(
        start_date + timedelta(days=HORIZON_DAYS * week) for week in range(weeks)
    )
    examples = purchase.build_training_examples(
        labelled_snapshots(spark, source, run_dates)
    )
    return purchase.backtest(examples, run_dates)


def feature_predictive_power(
    spark: SparkSession,
    source: Source,
    run_dates: Sequence[RunDate] = (TRAINING_DATE, SCORING_DATE),
) -> DataFrame:
    """Compute each feature's univariate AUC for predicting a purchase in the following week."""
    return compute_feature_auc(
        labelled_snapshots(spark, source, run_dates), format_run_dates(run_dates)
    )


def customer_segments(
    spark: SparkSession,
    source: Source,
    run_date: RunDate = SCORING_DATE,
    segments: int = 5,
) -> DataFrame:
    """Cluster a snapshot's customers into behavioural segments."""
    return find_segments(feature_snapshot(spark, source, run_date), segments)


def _prepare_model_and_snapshot(
    spark: SparkSession, source: Source, training_date: RunDate, run_date: RunDate
) -> tuple[purchase.FitResult, DataFrame]:
    """Return the fit result and labelled scoring snapshot, building both dates in one pass."""
    if day_number(run_date) - day_number(training_date) < HORIZON_DAYS:
        raise ValueError(
            "the training labels would include orders from the run date on"
        )
    labelled = labelled_snapshots(spark, source, [training_date, run_date])
    training_df, scoring_df = (
        labelled.filter(col("run_date") == date_label(day))
        for day in (training_date, run_date)
    )
    return purchase.fit(purchase.build_training_examples(training_df)), scoring_df
