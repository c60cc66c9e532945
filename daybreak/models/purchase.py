"""Baseline model that uses the features to predict whether a customer orders within seven days.

The model is a ridge-penalised logistic regression on the signed logarithm of each feature. MLlib
fits it and only the coefficients are kept, so scores and explanations are plain column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    exp,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    log1p,
    sequence,
    sort_array,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from daybreak.errors import ConvergenceError
from daybreak.functions.numbers import signed_log
from daybreak.functions.rows import create_literal_df, make_struct
from daybreak.functions.times import format_epoch_day, day_number, to_epoch_day
from daybreak.schema import FEATURES, SNAPSHOT_KEY, build_schema
from daybreak.scratch import materialize
from daybreak.session import run_in_parallel
from daybreak.storage.outputs import overwrite_table

HORIZON_DAYS = 7

# Objective: mean log loss + RIDGE_PENALTY * sum of squared weights.
RIDGE_PENALTY = 0.005

_MAX_ITERATIONS = 1_000
_CONVERGENCE_TOLERANCE = 1e-12
_GRADIENT_TOLERANCE = 1e-6

# Keeps scores strictly between 0 and 1 in double precision.
_MAX_LOG_ODDS = 30.0

_MODEL_SCHEMA = build_schema(term="string", weight="double", training_mean="double")


@dataclass(frozen=True)
class PurchaseModel:
    """The intercept, feature weights and training means of the transformed features."""

    intercept: float
    weights: Sequence[float]
    means: Sequence[float]

    def log_odds(self, inputs: Column | str) -> Column:
        """Return the log odds of a purchase for an array of model inputs."""
        return _dot(inputs, lit(list(self.weights))) + self.intercept

    def score(self) -> Column:
        """Return the purchase probability for a snapshot row."""
        limit = lit(_MAX_LOG_ODDS)
        return _sigmoid(greatest(-limit, least(limit, self.log_odds(_model_inputs()))))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table, with one row per feature and one for the ``intercept``."""
        rows = [
            *zip(FEATURES, self.weights, self.means),
            ("intercept", self.intercept, 1.0),
        ]
        return create_literal_df(spark, rows, _MODEL_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a small Parquet table, overwriting any existing one."""
        overwrite_table(self.terms(spark), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PurchaseModel:
        """Load a model written by ``save``."""
        terms = {
            row.term: row
            for row in spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
        }
        weights = [terms[name].weight for name in FEATURES]
        return cls(
            terms["intercept"].weight,
            weights,
            [terms[n].training_mean for n in FEATURES],
        )


@dataclass(frozen=True)
class FitResult:
    """A fitted model with the row and buyer counts of its training data."""

    model: PurchaseModel
    rows: int
    buyers: int

    @property
    def is_informed(self) -> bool:
        """Whether the training data had both classes. If not, the model predicts a constant."""
        return 0 < self.buyers < self.rows


def with_labels(
    snapshots: DataFrame, orders: DataFrame, run_dates: Sequence[str]
) -> DataFrame:
    """Add ``bought``: whether the customer has a clean order in the week starting on the run date."""
    run_days = list(map(day_number, run_dates))
    order_day = to_epoch_day("order_time")
    buyers = (
        orders.filter(
            order_day.between(min(run_days), max(run_days) + HORIZON_DAYS - 1)
        )
        .withColumn(
            "run_day", explode(sequence(order_day - HORIZON_DAYS + 1, order_day))
        )
        .filter(col("run_day").isin(run_days))
        .groupBy("customer_id", format_epoch_day("run_day").alias("run_date"))
        .agg(lit(True).alias("bought"))
    )
    return snapshots.join(buyers, list(SNAPSHOT_KEY), "left").fillna({"bought": False})


def find_censored_dates(orders: DataFrame, run_dates: Sequence[str]) -> list[str]:
    """Return the run dates whose label window extends past the latest order date."""
    last_day = orders.agg(F.max(to_epoch_day("order_time"))).first()[0]
    return [
        d
        for d in run_dates
        if last_day is None or day_number(d) + HORIZON_DAYS - 1 > last_day
    ]


def build_training_examples(labelled_df: DataFrame) -> DataFrame:
    """Convert labelled rows to deduplicated model ``inputs``, with ``count`` as the sample weight.

    Most customers are inactive and have identical features, so this makes each training iteration
    much cheaper.
    """
    weighted_df = labelled_df.groupBy("run_date", "bought", *FEATURES).count()
    return materialize(
        weighted_df.select(
            "run_date", "bought", "count", _model_inputs().alias("inputs")
        )
    )


def fit(examples: DataFrame, max_iterations: int = _MAX_ITERATIONS) -> FitResult:
    """Fit the model. Raises ``ConvergenceError`` if it does not converge to the optimum."""
    count = col("count")
    label = col("bought").cast("int").alias("label")
    num_rows, num_buyers, means = examples.agg(
        zeroifnull(F.sum(count)), zeroifnull(F.sum(count * label)), _mean_inputs()
    ).first()
    smoothed_log_odds = math.log((num_buyers + 0.5) / (num_rows - num_buyers + 0.5))
    fallback = FitResult(
        PurchaseModel(smoothed_log_odds, [0.0] * len(FEATURES), means),
        num_rows,
        num_buyers,
    )
    if not fallback.is_informed:
        return fallback

    train_df = examples.select(
        array_to_vector("inputs").alias("features"), label, count
    )
    regression = LogisticRegression(
        regParam=2 * RIDGE_PENALTY,
        standardization=False,
        weightCol="count",
        maxIter=max_iterations,
        tol=_CONVERGENCE_TOLERANCE,
    ).fit(train_df)
    model = PurchaseModel(
        regression.intercept, regression.coefficients.toArray().tolist(), means
    )
    _require_convergence(model, examples)
    return FitResult(model, num_rows, num_buyers)


def backtest(examples: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Report log loss for each date after the first, using a model trained on all earlier dates."""
    spark = examples.sparkSession
    test_dates = sorted(run_dates)[1:]
    fits = run_in_parallel(
        spark, lambda day: fit(examples.filter(col("run_date") < day)), test_dates
    )
    models = create_literal_df(
        spark,
        [
            (
                (day, f.rows, f.buyers / f.rows, f.model.intercept, f.model.weights)
                if f.is_informed
                else (day, f.rows, None, None, None)
            )
            for day, f in zip(test_dates, fits)
        ],
        "run_date string, train_rows long, rate double, intercept double, weights array<double>",
    )

    log_odds = col("log_odds")
    bought = col("bought")
    rate = col("rate")
    metrics = (
        examples.join(broadcast(models), "run_date")
        .withColumn("log_odds", _dot("inputs", "weights") + col("intercept"))
        .groupBy("run_date")
        .agg(
            F.sum(when(bought, col("count"))).alias("buyers"),
            _weighted_mean(_sigmoid(log_odds)).alias("mean_score"),
            _weighted_mean(
                log1p(exp(when(bought, -log_odds).otherwise(log_odds)))
            ).alias("log_loss"),
            _weighted_mean(-log(when(bought, rate).otherwise(1 - rate))).alias(
                "baseline_log_loss"
            ),
        )
    )
    train_counts = models.select("run_date", "train_rows")
    return train_counts.join(broadcast(metrics), "run_date", "left").fillna(
        {"buyers": 0}
    )


def explain(model: PurchaseModel, snapshot: DataFrame, top_k: int) -> DataFrame:
    """Return each customer's ``top_k`` positive and ``top_k`` negative feature contributions.

    A ``contribution`` is the feature's effect on the log odds relative to the average training
    customer. All 17 sum to exactly that difference: for a linear model they are the SHAP values.
    A customer with no nonzero contributions gets a single row with nulls.
    """
    names, weights, means = (
        lit(list(values)) for values in (FEATURES, model.weights, model.means)
    )
    effects = transform(
        array(*FEATURES),
        lambda value, index: make_struct(
            contribution=(signed_log(value) - means[index]) * weights[index],
            feature=names[index],
            feature_value=value,
        ),
    )

    def get_top_effects(direction: str, sign: int) -> Column:
        top_effects = F.slice(sort_array("effects", asc=sign < 0), 1, top_k)
        return transform(
            F.filter(top_effects, lambda effect: effect["contribution"] * sign > 0),
            lambda effect, index: make_struct(
                direction=lit(direction), rank=index + 1, effect=effect
            ),
        )

    explanations = concat(get_top_effects("raised", 1), get_top_effects("lowered", -1))
    return (
        snapshot.select(
            *SNAPSHOT_KEY, model.score().alias("score"), effects.alias("effects")
        )
        .select(*SNAPSHOT_KEY, "score", inline_outer(explanations))
        .select("*", "effect.feature", "effect.feature_value", "effect.contribution")
        .drop("effect")
    )


def _require_convergence(model: PurchaseModel, examples: DataFrame) -> None:
    # MLlib returns a model even if it has not converged. The loss is convex, so a near-zero
    # gradient confirms the optimum.
    residual = _sigmoid(model.log_odds("inputs")) - col("bought").cast("int")
    residuals_df = examples.withColumn("error", residual)
    intercept_grad, weight_grads = residuals_df.agg(
        _weighted_mean(col("error")), _mean_inputs("error")
    ).first()
    penalised_grads = (
        grad + 2 * RIDGE_PENALTY * w for grad, w in zip(weight_grads, model.weights)
    )
    max_abs_grad = max(map(abs, (intercept_grad, *penalised_grads)))
    if not max_abs_grad <= _GRADIENT_TOLERANCE:
        raise ConvergenceError(
            f"the purchase model did not converge: gradient {max_abs_grad:.1e}"
        )


def _model_inputs() -> Column:
    return transform(array(*FEATURES), signed_log)


def _dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("count")) / F.sum("count")


def _mean_inputs(factor: str = "1") -> Column:
    """Return an array with the weighted mean of each input multiplied by ``factor``."""
    means = (
        f"sum(count * {factor} * inputs[{n}]) / sum(count)"
        for n in range(len(FEATURES))
    )
    return array(*(expr(f"coalesce({mean}, 0)") for mean in means))
