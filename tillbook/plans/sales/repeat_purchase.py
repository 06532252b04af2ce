"""Predict each customer's repeat purchase probability from recency and frequency.

Uses the MBG/NBD model of Batislam, Denizel and Filiztekin (2007). Each customer has an individual
purchase rate and an individual probability of churning after each order. The distributions of both
are fitted to all history up to the cutoff. Because the model describes the purchase process rather
than a fixed horizon, a few months of history are enough to predict a year.
"""

import math
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide
from tillbook.functions.parsing import parse_month_day_year
from tillbook.operators.ordering import with_running_totals
from tillbook.plans.sales.customers import CUSTOMER_ID, drop_null_customer_ids
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import TableFolder

# Per-customer features: distinct order dates after the first, days since the first order, and days
# since the latest order.
_FEATURES = ("repeats", "known_days", "idle_days")

# Log-scale bin resolution for fitting: features in a bin differ by less than about 1 part in this.
_RESOLUTION = 8

# Search along each parameter, and along the two pairs that preserve a distribution's mean.
_SEARCH_DIRECTIONS = np.vstack([np.eye(4), [1, 1, 0, 0], [0, 0, 1, 1]])

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


class RepeatModel(NamedTuple):
    """Daily order rate is Gamma(`shape`, `days`); churn probability is Beta(`leave`, `stay`)."""

    shape: float
    days: float
    leave: float
    stay: float

    def probability(self, horizon_days: int) -> Column:
        """Return the probability that a customer is still active and orders within the horizon."""
        repeats, tenure_days, idle_days = map(F.col, _FEATURES)
        shape = self.shape + repeats
        rate = self.days + tenure_days
        churn_odds = (
            self.leave / (self.stay + repeats) * (rate / (rate - idle_days)) ** shape
        )
        return (1 - (rate / (rate + horizon_days)) ** shape) / (1 + churn_odds)


class StoredPredictions(NamedTuple):
    """The stored results of `predict_repeat_purchases` and `evaluate_predictions`."""

    predictions: DataFrame
    quality: DataFrame


def write_predictions(
    export: DataFrame, cutoff: date, output: TableFolder
) -> StoredPredictions:
    """Write the `predictions` and `quality` tables for the year after the cutoff."""
    with scratch_scope(output.spark):
        predictions = output.replace(
            "predictions", predict_repeat_purchases(export, cutoff)
        )
        quality = output.replace("quality", evaluate_predictions(predictions))
    return StoredPredictions(predictions, quality)


def predict_repeat_purchases(
    export: DataFrame, cutoff: date, horizon_days: int = 365
) -> DataFrame:
    """Predict the probability that each customer seen by `cutoff` orders within the horizon.

    Also returns n_orders and idle_days as of the cutoff, and the ground-truth label ordered_again.
    """
    histories = materialize(
        _build_customer_histories(export, cutoff, horizon_days), "order-histories"
    )
    probability = _fit(histories.select(*_FEATURES)).probability(horizon_days)
    return histories.select(
        CUSTOMER_ID,
        "n_orders",
        "idle_days",
        "ordered_again",
        probability.alias("probability"),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return a single row of evaluation metrics for the predictions.

    `model_auc` is the model's ROC AUC, and `recency_auc` that of a baseline ranking by fewest idle
    days. `mean_probability` should be near `true_share`; `brier_score` is the mean squared error.
    """
    label = F.col("ordered_again").cast("int")
    scores = [
        F.col("probability").alias("model"),
        (-F.col("idle_days")).alias("recency"),
    ]
    score_stats = (
        predictions.select("ordered_again", "probability", *scores)
        .unpivot(
            ["ordered_again", "probability"], ["model", "recency"], "ranker", "score"
        )
        .groupBy("ranker", "score")
        .agg(
            F.sum(label).alias("returned"),
            F.sum(1 - label).alias("lost"),
            F.sum("probability").alias("expected"),
            F.sum((F.col("probability") - label) ** 2).alias("squared_error"),
        )
    )
    score_stats = with_running_totals(
        score_stats, ["score"], {"lost_so_far": F.col("lost")}, per=["ranker"]
    )

    def sum_for_ranker(value: Column, ranker: str = "model") -> Column:
        return F.sum(F.when(F.col("ranker") == ranker, value))

    # Mann-Whitney U: for each positive, count the negatives with a lower score. Ties count as half.
    concordant_pairs = F.col("returned") * (F.col("lost_so_far") - F.col("lost") / 2)
    n_positive = sum_for_ranker(F.col("returned"))
    n_negative = sum_for_ranker(F.col("lost"))
    n_pairs = n_positive.cast("double") * n_negative
    n_customers = F.coalesce(n_positive + n_negative, F.lit(0))
    return score_stats.agg(
        n_customers.alias("n_customers"),
        safe_divide(n_positive, n_customers).alias("true_share"),
        safe_divide(sum_for_ranker(F.col("expected")), n_customers).alias(
            "mean_probability"
        ),
        safe_divide(sum_for_ranker(F.col("squared_error")), n_customers).alias(
            "brier_score"
        ),
        safe_divide(sum_for_ranker(concordant_pairs), n_pairs).alias("model_auc"),
        safe_divide(sum_for_ranker(concordant_pairs, "recency"), n_pairs).alias(
            "recency_auc"
        ),
    )


def _build_customer_histories(
    export: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return one row per customer seen by the cutoff, with point-in-time features and the label."""
    order_age = F.datediff(
        F.lit(cutoff), parse_month_day_year(F.col("order_date"))
    ).cast("bigint")
    is_observed = F.col("age") >= 0
    observed_age = F.when(is_observed, F.col("age"))
    return (
        drop_null_customer_ids(export)
        .select(CUSTOMER_ID, "order_id", order_age.alias("age"))
        .groupBy(CUSTOMER_ID)
        .agg(
            F.count_distinct(F.when(is_observed, F.col("order_id"))).alias("n_orders"),
            (F.count_distinct(observed_age) - 1).alias("repeats"),
            F.max(observed_age).alias("known_days"),
            F.min(observed_age).alias("idle_days"),
            F.bool_or(F.col("age").between(-horizon_days, -1)).alias("ordered_again"),
        )
        .filter(F.col("idle_days").isNotNull())
    )


def _fit(features: DataFrame) -> RepeatModel:
    """Fit the model by maximising the posterior with a pattern search over the log parameters.

    Similar customers are first binned in Spark. The date range limits this to a few tens of
    thousands of bins, regardless of customer count. A weak prior, worth about one customer, keeps
    the parameters finite when the data does not constrain them.
    """
    bins = features.groupBy(
        *(F.floor(_RESOLUTION * F.log1p(name)) for name in _FEATURES)
    )
    bins = bins.agg(
        F.count("*").alias("n"), *(F.avg(name).alias(name) for name in _FEATURES)
    )
    rows = sorted(bins.select("n", *_FEATURES).collect())
    n_customers, repeats, tenure_days, idle_days = (
        np.array(rows, float).reshape(-1, 4).T
    )
    unique_repeats, inverse_indices = np.unique(
        repeats := repeats.round(), return_inverse=True
    )
    prior_mean = np.log(
        [1, 1 + n_customers @ tenure_days / max(n_customers.sum(), 1), 1, 1]
    )

    def log_posterior(log_params: np.ndarray) -> float:
        shape, rate, churn_alpha, churn_beta = np.exp(log_params)
        frequency_terms = _log_rising_factorial(
            shape, unique_repeats
        ) + _log_rising_factorial(churn_beta, unique_repeats + 1)
        frequency_terms -= _log_rising_factorial(
            churn_alpha + churn_beta, unique_repeats + 1
        )
        active_term = -(shape + repeats) * np.log(rate + tenure_days)
        churned_term = -(shape + repeats) * np.log(rate + (tenure_days - idle_days))
        mixture_term = np.logaddexp(
            active_term, churned_term + np.log(churn_alpha / (churn_beta + repeats))
        )
        log_likelihood = n_customers @ (
            frequency_terms[inverse_indices] + shape * math.log(rate) + mixture_term
        )
        return log_likelihood - ((log_params - prior_mean) ** 2).sum() / 2

    best, step = prior_mean, 1.0
    while step > 1e-3:
        candidates = [
            best,
            *(best + step * _SEARCH_DIRECTIONS),
            *(best - step * _SEARCH_DIRECTIONS),
        ]
        new_best = max(candidates, key=log_posterior)
        best, step = new_best, step / 2 if new_best is best else min(2 * step, 1.0)
    return RepeatModel(*np.exp(best).tolist())


def _log_rising_factorial(start: float, counts: np.ndarray) -> np.ndarray:
    """Return log(start * (start + 1) * ... * (start + n - 1)) for each n in `counts`."""
    return _log_gamma(start + counts) - math.lgamma(start)
