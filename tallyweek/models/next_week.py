"""Predictions for the next weekly report: which users will lapse, and each user's total.

Both models build user features from the four weeks before a cutoff. They start from the activity rate model fitted
on those weeks, and train a correction on earlier cutoffs, whose outcomes are already known. The correction has a
fixed ridge penalty, so its influence grows with the number of examples and the length of their histories. The week
starting at the requested cutoff is held out for evaluation only.
"""

import json
import logging
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    exp,
    expm1,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from tallyweek.functions.counts import count_distinct_offsets, sum_if, total_count
from tallyweek.functions.dates import (
    DAYS_PER_WEEK,
    DateLike,
    in_window,
    parse_date,
    window_dates,
)
from tallyweek.models.activity_rates import ActivityRates
from tallyweek.storage.tables import collect_partition_values
from tallyweek.storage.workspace import materialize

log = logging.getLogger(__name__)

HISTORY_WEEKS = 4
TRAINING_CUTOFFS = 3

# L2 penalty on each correction coefficient, with roughly the weight of this many training examples.
_RIDGE_PENALTY = 3.0

_WEEKS = range(1, HISTORY_WEEKS + 1)
_ACTIVE_DAYS_COLUMNS = [f"days_{week}" for week in _WEEKS]
_TOTAL_COLUMNS = [f"total_{week}" for week in _WEEKS]
_OBSERVED_DAYS_COLUMNS = [f"known_{week}" for week in _WEEKS]


@dataclass(frozen=True)
class BacktestResult:
    """Predictions with actuals, and the mean squared error of the model and of its baseline.

    The activity rates were fitted on ``history_days`` days, and the correction on ``examples`` earlier user-weeks.
    """

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None
    history_days: int
    examples: int


@dataclass(frozen=True)
class _Snapshots:
    """User feature snapshots at the training cutoffs (``earlier``) and at the requested cutoff (``current``).

    ``trust`` is the ratio of the longest training history to the current history, in observed days, capped at 1.
    """

    earlier: DataFrame
    current: DataFrame
    history_days: int
    trust: float


def predict_lapses(daily: DataFrame, cutoff: DateLike) -> BacktestResult:
    """Predict the probability that a user active in the last four weeks has no row in the week starting at the cutoff.

    The correction is a logistic regression on activity frequency and recency. The baseline predicts
    0.25 for users active in the last week and 0.75 for the others.
    """
    snapshots = _build_snapshots(daily, parse_date(cutoff))
    lapsed = col("next_days") == 0
    features = [
        *map(log1p, _impute_missing_days(_ACTIVE_DAYS_COLUMNS)),
        F.log(reduce(add, _impute_missing_days(_ACTIVE_DAYS_COLUMNS))),
        log1p("idle_days"),
        col("idle_days") / DAYS_PER_WEEK,
    ]
    baseline = when(col("days_1") > 0, 0.25).otherwise(0.75)
    initial_log_odds = F.log(col("chances")[0] / (1 - col("chances")[0]))
    log_odds = initial_log_odds + snapshots.trust * _fit_logistic_correction(
        snapshots.earlier, lapsed, initial_log_odds, features
    )
    probability = 1 / (1 + exp(-log_odds))
    predictions_df = snapshots.current.select(
        "email", lapsed.alias("lapsed"), probability.alias("lapse_probability")
    )
    return _evaluate_backtest(
        "Lapse model",
        predictions_df,
        snapshots,
        lapsed.cast("double"),
        probability,
        baseline,
    )


def forecast_totals(daily: DataFrame, cutoff: DateLike) -> BacktestResult:
    """Forecast each recently active user's total for the week starting at the cutoff.

    The correction is a linear regression on ln(1 + total). Errors are measured on the same log scale, so
    that service accounts do not dominate. The baseline repeats last week's total.
    """
    snapshots = _build_snapshots(daily, parse_date(cutoff))
    actual = log1p("next_total")
    baseline = log1p("total_1")
    active_days = _impute_missing_days(_ACTIVE_DAYS_COLUMNS)
    totals = _impute_missing_days(_TOTAL_COLUMNS)
    active_share = _sum_columns(_ACTIVE_DAYS_COLUMNS) / _sum_columns(
        _OBSERVED_DAYS_COLUMNS
    )
    log_weekly_mean = log1p(
        DAYS_PER_WEEK
        * _sum_columns(_TOTAL_COLUMNS)
        / _sum_columns(_OBSERVED_DAYS_COLUMNS)
    )
    features = [
        *map(log1p, totals + active_days),
        active_share,
        log_weekly_mean,
        log_weekly_mean * active_share,
        log1p("idle_days"),
    ]

    # Shrink each user's volume towards the population mean, which has the weight of one active day.
    volume = log1p(_sum_columns(_TOTAL_COLUMNS) / _sum_columns(_ACTIVE_DAYS_COLUMNS))
    mean_volume = snapshots.current.agg(avg(volume)).first()[0] or 0.0
    events_per_day = expm1(
        (volume * _sum_columns(_ACTIVE_DAYS_COLUMNS) + mean_volume)
        / (_sum_columns(_ACTIVE_DAYS_COLUMNS) + 1)
    )
    initial_estimate = reduce(
        add,
        (
            col("chances")[count] * log1p(count * events_per_day)
            for count in range(1, DAYS_PER_WEEK + 1)
        ),
    )
    correction = _fit_linear_correction(
        snapshots.earlier, actual, initial_estimate, features
    )
    estimate = greatest(initial_estimate + snapshots.trust * correction, lit(0.0))
    predictions_df = snapshots.current.select(
        "email",
        col("total_1").alias("previous_total"),
        col("next_total").alias("actual_total"),
        expm1(estimate).alias("forecast_total"),
    )
    return _evaluate_backtest(
        "Forecast", predictions_df, snapshots, actual, estimate, baseline
    )


def _build_snapshots(daily: DataFrame, cutoff: date) -> _Snapshots:
    """Build user feature snapshots at the training cutoffs and the requested cutoff in a single shuffle.

    Week 1 is the last week before a snapshot's cutoff, and ``next`` is the week starting at it. A training
    cutoff whose next week has no data at all is treated as an outage, not mass churn, and is excluded.
    ``chances`` holds the activity rate model's probabilities of 0 to 7 active days in the next week, and
    ``known_<n>`` counts the days with data in week n.
    """
    num_weeks = 1 + TRAINING_CUTOFFS + HISTORY_WEEKS
    end_date = cutoff + timedelta(DAYS_PER_WEEK)

    def aggregate_week(week_index: int) -> Column:
        offset = datediff(lit(end_date), "day") - 1 - week_index * DAYS_PER_WEEK
        in_week = offset.between(0, DAYS_PER_WEEK - 1)
        return struct(
            count_distinct_offsets(offset, DAYS_PER_WEEK).alias("days"),
            sum_if(in_week, total_count()).alias("total"),
            F.min(when(in_week, offset)).alias("idle"),
        ).alias(f"week_{week_index}")

    def build_snapshot_struct(lag: int) -> Column:
        return struct(
            lit(lag).alias("weeks_back"),
            *(
                col(f"week_{lag}.{field}").alias(f"next_{field}")
                for field in ("days", "total")
            ),
            *(
                col(f"week_{lag + n}.{field}").alias(f"{field}_{n}")
                for field in ("days", "total")
                for n in _WEEKS
            ),
            coalesce(
                *(col(f"week_{lag + n}.idle") + (n - 1) * DAYS_PER_WEEK for n in _WEEKS)
            ).alias("idle_days"),
        )

    recent_df = daily.filter(
        col("email").isNotNull() & in_window(end_date, num_weeks * DAYS_PER_WEEK)
    )
    snapshots_df = materialize(
        recent_df.groupBy("email")
        .agg(*map(aggregate_week, range(num_weeks)))
        .select(
            "email",
            inline(array(*map(build_snapshot_struct, range(1 + TRAINING_CUTOFFS)))),
        )
        .filter(col("idle_days").isNotNull()),
        "user-snapshots",
    )
    observed_dates = set(collect_partition_values(recent_df, "day"))
    observed_day_counts = [
        len(
            observed_dates.intersection(
                window_dates(end_date - timedelta(week * DAYS_PER_WEEK))
            )
        )
        for week in range(num_weeks)
    ]
    history_lengths = [
        sum(observed_day_counts[lag + week] for week in _WEEKS)
        for lag in range(1 + TRAINING_CUTOFFS)
    ]
    training_lags = [
        lag for lag in range(1, 1 + TRAINING_CUTOFFS) if observed_day_counts[lag]
    ]

    weeks_back = col("weeks_back")
    active_days = _sum_columns(_ACTIVE_DAYS_COLUMNS).cast("int")
    rates = ActivityRates.fit(
        dict(
            snapshots_df.filter(weeks_back == 0).groupBy(active_days).count().collect()
        ),
        history_lengths[0],
    )
    pmf_lookup = [
        [rates.next_week(num_active, length) for num_active in range(length + 1)]
        for length in history_lengths
    ]
    probabilities = from_json(
        lit(json.dumps(pmf_lookup)), "array<array<array<double>>>"
    )[weeks_back][active_days]
    snapshots_df = snapshots_df.withColumns(
        {"chances": probabilities}
        | {f"known_{n}": lit(observed_day_counts)[weeks_back + n] for n in _WEEKS}
    )
    correction_weight = min(
        max((history_lengths[lag] for lag in training_lags), default=0)
        / max(history_lengths[0], 1),
        1,
    )
    return _Snapshots(
        snapshots_df.filter(weeks_back.isin(training_lags)),
        snapshots_df.filter(weeks_back == 0),
        history_lengths[0],
        correction_weight,
    )


def _impute_missing_days(weekly_columns: list[str]) -> list[Column]:
    """Return the weekly metrics with the user's daily mean imputed for days that have no data for any user."""
    daily_mean = _sum_columns(weekly_columns) / _sum_columns(_OBSERVED_DAYS_COLUMNS)
    return [
        col(column) + (DAYS_PER_WEEK - col(observed_column)) * daily_mean
        for column, observed_column in zip(weekly_columns, _OBSERVED_DAYS_COLUMNS)
    ]


def _sum_columns(columns: list[str]) -> Column:
    return expr(" + ".join(columns))


def _fit_linear_correction(
    train_df: DataFrame, label: Column, offset: Column, features: list[Column]
) -> Column:
    """Fit a ridge regression to the residual ``label - offset``, aggregating the normal equations in one pass."""
    features = [lit(1.0), *features]
    names = [f"x{i}" for i in range(len(features) + 1)]
    sum_exprs = (
        expr(f"coalesce(sum({row} * {column}), 0)")
        for row in names[:-1]
        for column in names
    )
    cross_products = np.reshape(
        train_df.select(*features, label - offset).toDF(*names).agg(*sum_exprs).first(),
        (-1, len(names)),
    )
    coefficients = np.linalg.solve(
        cross_products[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)),
        cross_products[:, -1],
    )
    return _weighted_sum(features, coefficients)


def _fit_logistic_correction(
    train_df: DataFrame, label: Column, offset: Column, features: list[Column]
) -> Column:
    """Fit a ridge logistic regression by Newton's method and return the correction to the log odds ``offset``.

    Day counts have at most tens of thousands of distinct values regardless of the number of users, so the
    distinct examples are collected to the driver with their counts as weights.
    """
    features = [lit(1.0), *features]
    weighted_rows = (
        train_df.groupBy(label.cast("double"), offset, *features[1:]).count().collect()
    )
    train_data = np.reshape(sorted(weighted_rows), (-1, len(features) + 2))
    labels = train_data[:, 0]
    offsets = train_data[:, 1]
    weights = train_data[:, -1]
    design_matrix = np.column_stack([np.ones(len(train_data)), train_data[:, 2:-1]])
    coefficients = np.zeros(len(features))
    while True:
        probs = 1 / (1 + np.exp(-offsets - design_matrix @ coefficients))
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs))
        ) @ design_matrix + _RIDGE_PENALTY * np.eye(len(features))
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (weights * (labels - probs))
            - _RIDGE_PENALTY * coefficients,
        )
        # Damp the step: changing every log odds by at most 1 always lowers the loss.
        max_logit_change = np.abs(design_matrix @ step).max(initial=0)
        coefficients += step / max(max_logit_change, 1)
        if max_logit_change < 1e-8:
            return _weighted_sum(features, coefficients)


def _weighted_sum(features: list[Column], weights: np.ndarray) -> Column:
    return reduce(
        add, (feature * weight for feature, weight in zip(features, weights.tolist()))
    )


def _evaluate_backtest(
    model_name: str,
    predictions_df: DataFrame,
    snapshots: _Snapshots,
    actual: Column,
    predicted: Column,
    baseline: Column,
) -> BacktestResult:
    errors = snapshots.current.agg(
        *(avg((estimate - actual) ** 2) for estimate in (predicted, baseline))
    ).first()
    log.info("%s: held-out error %s, baseline %s", model_name, *errors)
    return BacktestResult(
        predictions_df, *errors, snapshots.history_days, snapshots.earlier.count()
    )
