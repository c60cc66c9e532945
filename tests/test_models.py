"""Tests for fitted models against NumPy reference implementations and held-out labels."""

import numpy as np
import pandas as pd
import pytest

from daybreak.errors import ConvergenceError
from daybreak.models import purchase, segments
from daybreak.plans import models
from daybreak.schema import FEATURES, ORDERS
from daybreak.specs import expand_query_references
from tests.shops import (
    WORKED_EXAMPLE,
    make_snapshot_df,
    make_snapshot_row,
    write_tables,
)
from tests.support import collect_sorted_rows, run_sql, get_sample_folder

TRAINING, SCORING = "2025-09-01", "2025-10-01"


def load_labelled_rows(source, *run_dates):
    cutoffs_cte = f"WITH cutoffs AS (SELECT unnest({list(run_dates)})::TIMESTAMP AS t) "
    arrow_table = run_sql(
        cutoffs_cte
        + expand_query_references("FROM ${labelled_at_cutoffs} ORDER BY customer_id"),
        source,
    )
    return arrow_table.to_pandas()


def transform_features(pdf):
    values = pdf[list(FEATURES)].to_numpy(float)
    return np.sign(values) * np.log1p(np.abs(values))


def predict(weights, pdf):
    return 1 / (1 + np.exp(-(transform_features(pdf) @ weights[:-1] + weights[-1])))


def fit_reference_model(pdf):
    """Fit L2 logistic regression by Newton's method and return the weights, intercept last."""
    design_matrix = np.column_stack([transform_features(pdf), np.ones(len(pdf))])
    l2_penalty = np.diag([0.01] * len(FEATURES) + [0.0])
    weights = np.zeros(len(FEATURES) + 1)
    for _ in range(30):
        scores = predict(weights, pdf)
        gradient = (
            design_matrix.T @ (scores - pdf.bought) / len(pdf) + l2_penalty @ weights
        )
        hessian = (design_matrix.T * scores * (1 - scores)) @ design_matrix / len(
            pdf
        ) + l2_penalty
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def log_loss(scores, labels):
    return -np.mean(np.log(np.where(labels, scores, 1 - scores)))


def roc_auc(scores, labels):
    pairwise_diffs = np.subtract.outer(
        np.asarray(scores[labels]), np.asarray(scores[~labels])
    )
    return np.mean(np.sign(pairwise_diffs)) / 2 + 0.5


def test_gains_report_shows_lift_in_top_decile(spark, sample):
    report = {
        row.top_pct: row for row in models.purchase_model_gains(spark, sample).collect()
    }
    assert sorted(report) == list(range(1, 101))
    assert report[10].lift > 1.5 and report[100].recall == report[100].lift == 1


def test_coefficients_match_reference_model(spark, sample):
    expected = dict(
        zip(
            [*FEATURES, "intercept"],
            np.exp(fit_reference_model(load_labelled_rows(sample, TRAINING))),
        )
    )
    actual = dict(
        collect_sorted_rows(models.purchase_model_coefficients(spark, sample))
    )
    assert actual == pytest.approx(expected, rel=1e-5)


def test_scores_match_saved_model_and_meet_baselines_on_holdout_week(
    spark, sample, tmp_path
):
    train_pdf = load_labelled_rows(sample, TRAINING)
    holdout_pdf = load_labelled_rows(sample, SCORING)
    result_df = models.purchase_model_scores(spark, sample, output=str(tmp_path))
    scored_pdf = result_df.orderBy("customer_id").toPandas()
    assert scored_pdf.drop(columns="score").equals(
        holdout_pdf[["customer_id", "run_date", "bought"]]
    )
    assert log_loss(scored_pdf.score, holdout_pdf.bought) < log_loss(
        train_pdf.bought.mean(), holdout_pdf.bought
    )
    baseline_auc = roc_auc(holdout_pdf.sessions_cnt_30d, holdout_pdf.bought)
    assert roc_auc(scored_pdf.score, holdout_pdf.bought) >= baseline_auc - 0.05

    saved_model = purchase.PurchaseModel.load(
        spark, f"{tmp_path}/models/training_date={TRAINING}"
    )
    np.testing.assert_allclose(
        scored_pdf.score,
        predict([*saved_model.weights, saved_model.intercept], holdout_pdf),
    )
    assert (tmp_path / "scores" / f"run_date={SCORING}").is_dir()


def test_backtest_trains_only_on_earlier_weeks(spark, messy):
    pdf = load_labelled_rows(messy, "2025-09-01", "2025-09-08", "2025-09-15")
    results = collect_sorted_rows(models.purchase_model_backtest(spark, messy, weeks=3))
    assert [result[0] for result in results] == ["2025-09-08", "2025-09-15"]
    for run_date, *metrics in results:
        train_pdf, holdout_pdf = (
            pdf[pdf.run_date < run_date],
            pdf[pdf.run_date == run_date],
        )
        scores = predict(fit_reference_model(train_pdf), holdout_pdf)
        losses = [
            log_loss(prediction, holdout_pdf.bought)
            for prediction in (scores, train_pdf.bought.mean())
        ]
        assert metrics == pytest.approx(
            [len(train_pdf), holdout_pdf.bought.sum(), scores.mean(), *losses], 1e-4
        )


def test_explanations_are_the_largest_contributions_in_each_direction(spark, messy):
    train_pdf = load_labelled_rows(messy, TRAINING)
    holdout_pdf = load_labelled_rows(messy, SCORING)
    contributions = (
        transform_features(holdout_pdf) - transform_features(train_pdf).mean(axis=0)
    ) * fit_reference_model(train_pdf)[:-1]
    contributions = pd.DataFrame(contributions, holdout_pdf.customer_id, FEATURES)
    result_pdf = (
        models.explain_purchase_scores(spark, messy, top=2).orderBy("rank").toPandas()
    )
    assert set(result_pdf.customer_id) == set(holdout_pdf.customer_id)
    for (customer_id, direction), group_pdf in result_pdf.groupby(
        ["customer_id", "direction"]
    ):
        sign = 1 if direction == "raised" else -1
        customer_contributions = contributions.loc[customer_id]
        top_contributions = sign * (sign * customer_contributions)[
            sign * customer_contributions > 0
        ].nlargest(2)
        np.testing.assert_allclose(group_pdf.contribution, top_contributions, atol=1e-4)
        np.testing.assert_allclose(
            group_pdf.contribution, customer_contributions[group_pdf.feature], atol=1e-4
        )


def test_model_falls_back_to_constant_score_without_buyers(spark, tmp_path):
    source = write_tables(tmp_path, WORKED_EXAMPLE | {ORDERS: []})
    assert collect_sorted_rows(models.purchase_model_coefficients(spark, source)) == []
    backtest_df = models.purchase_model_backtest(spark, source, weeks=2)
    assert collect_sorted_rows(backtest_df) == [("2025-09-08", 4, 0, None, None, None)]
    [(score,)] = set(
        collect_sorted_rows(models.purchase_model_scores(spark, source), "score")
    )
    assert 0 < score < 0.5


def test_constant_feature_has_odds_ratio_of_one(spark, worked):
    odds_ratios = dict(
        collect_sorted_rows(
            models.purchase_model_coefficients(spark, worked, "2025-09-23")
        )
    )
    assert (
        odds_ratios["page_view_cnt_7d"] == 1.0 and odds_ratios["sessions_cnt_30d"] > 1.0
    )


def test_fit_raises_when_not_converged(spark, messy):
    train_df = purchase.build_training_examples(models.labelled_snapshots(spark, messy))
    with pytest.raises(ConvergenceError):
        purchase.fit(train_df, max_iterations=2)


def test_training_label_window_must_not_overlap_scoring_week(spark, worked):
    with pytest.raises(ValueError, match="training labels"):
        models.purchase_model_scores(spark, worked, "2025-09-25", SCORING)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_converge_with_inertia_at_most_activity_level_baseline(spark, scale):
    pdf = load_labelled_rows(get_sample_folder(scale), SCORING)
    log_features = pd.DataFrame(transform_features(pdf))
    scaled_features = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).fillna(0)
    result_pdf = (
        models.customer_segments(spark, get_sample_folder(scale))
        .orderBy("customer_id")
        .toPandas()
    )
    assert result_pdf.customer_id.equals(pdf.customer_id) and set(
        result_pdf.segment
    ) == set(range(5))

    centroids = scaled_features.groupby(result_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(scaled_features.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result_pdf.distance, distances[result_pdf.index, result_pdf.segment], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == result_pdf.segment) >= 0.99

    activity_conditions = [
        pdf.orders_cnt_30d > 0,
        pdf.sessions_cnt_30d > 0,
        pdf.days_since_last_purchase >= 0,
    ]
    baseline_residuals = scaled_features - scaled_features.groupby(
        np.select(activity_conditions, [1, 2, 3])
    ).transform("mean")
    assert (result_pdf.distance**2).sum() <= (baseline_residuals**2).to_numpy().sum()


@pytest.mark.parametrize(
    "views, expected", [([4, 4], 1), ([0, 0, 1, 9], 3), (range(5), 5)]
)
def test_few_distinct_feature_vectors_get_one_segment_each(spark, views, expected):
    rows = (
        make_snapshot_row(customer_id, page_view_cnt_30d=n)
        for customer_id, n in enumerate(views)
    )
    result_pdf = segments.find_segments(make_snapshot_df(spark, *rows), 5).toPandas()
    assert set(result_pdf.segment) == set(range(expected))
    np.testing.assert_allclose(result_pdf.distance, 0, atol=1e-12)
