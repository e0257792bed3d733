"""Per-user anomaly detection on daily activity.

Each day is scored against a leave-one-out profile of the user's *other* days, so an outlier cannot mask
itself by skewing the profile. Profiles are shrunk towards the population, which matters most for users
with little history. The score is the sum of three surprisals, each roughly a negative log-likelihood:

- volume: how far ln(1 + events) is from the user's mean for that weekday, relative to their variance;
- mix: how far the day's shares of the four actions diverge from the user's usual shares;
- weekday: how rarely the user is active on that day of the week.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    var_pop,
    weekday,
    when,
)

from tallyweek.functions.counts import sum_counts, total_count
from tallyweek.functions.dates import DAYS_PER_WEEK
from tallyweek.operators.numbering import with_row_numbers
from tallyweek.operators.rollups import consolidate
from tallyweek.schemas import COUNT_COLUMNS
from tallyweek.storage.workspace import materialize

# Weight of the population prior, as a pseudo-count of the user's own days or events.
_PRIOR_DAYS = 5
_PRIOR_EVENTS = 10
_MIN_VARIANCE = 0.01
# Mean mix surprisal of a day drawn from the user's own mix: half of three degrees of freedom.
_EXPECTED_MIX_SURPRISAL = 1.5


def score_user_days(daily_df: DataFrame) -> DataFrame:
    """Compute an anomaly score per user and day. Users with a single day are compared with the population only."""
    user_days_df = materialize(
        consolidate(daily_df.filter(col("email").isNotNull())), "user-days"
    ).withColumns(
        {
            "total": total_count(),
            "volume": log1p(total_count()),
            "weekday": weekday("day"),
        }
    )
    population = _compute_population_stats(user_days_df)
    user_window = Window.partitionBy("email")
    weekday_window = Window.partitionBy("email", "weekday")
    volume = col("volume")
    total = col("total")
    one = lit(1)

    profiles_df = user_days_df.withColumns(
        {
            "other_days": _leave_one_out_sum(one, user_window),
            "other_volume": _leave_one_out_sum(volume, user_window),
            "other_squares": _leave_one_out_sum(volume * volume, user_window),
            "other_total": _leave_one_out_sum(total, user_window),
            **{
                f"other_{column}": _leave_one_out_sum(col(column), user_window)
                for column in COUNT_COLUMNS
            },
            "weekday_days": _leave_one_out_sum(one, weekday_window),
            "weekday_volume": _leave_one_out_sum(volume, weekday_window),
        }
    )

    other_days = col("other_days")
    weekday_days = col("weekday_days")
    mean_prior_weight = population.variance / population.level_variance
    user_mean = _shrink_to_prior(
        col("other_volume"), other_days, population.level, mean_prior_weight
    )
    expected_volume = _shrink_to_prior(
        col("weekday_volume"), weekday_days, user_mean, _PRIOR_DAYS
    )
    sum_sq_deviations = col("other_squares") - col("other_volume") ** 2 / greatest(
        other_days, one
    )
    daily_variance = _shrink_to_prior(
        sum_sq_deviations,
        greatest(other_days, one) - 1,
        population.variance,
        _PRIOR_DAYS,
    )
    # Inflate the variance for short histories, where the estimated mean is itself less certain.
    variance = greatest(daily_variance, lit(_MIN_VARIANCE)) * (
        1 + 1 / (other_days + mean_prior_weight)
    )

    def divergence_term(column: str, population_share: float) -> Column:
        expected_share = _shrink_to_prior(
            col(f"other_{column}"), col("other_total"), population_share, _PRIOR_EVENTS
        )
        return when(
            col(column) > 0, col(column) * log(col(column) / (total * expected_share))
        ).otherwise(0.0)

    # High-volume accounts are overdispersed, so normalise the mix surprisal by the user's mean divergence.
    mean_divergence = _shrink_to_prior(
        _leave_one_out_sum(col("divergence"), user_window),
        other_days,
        _EXPECTED_MIX_SURPRISAL,
        _PRIOR_DAYS,
    )
    weekday_share = _shrink_to_prior(weekday_days, other_days, 1 / DAYS_PER_WEEK, 1)
    surprisals = {
        "volume_surprise": (volume - expected_volume) ** 2 / (2 * variance),
        "mix_surprise": col("divergence")
        / greatest(mean_divergence / _EXPECTED_MIX_SURPRISAL, one),
        "weekday_surprise": greatest(-log(DAYS_PER_WEEK * weekday_share), lit(0.0)),
    }
    return (
        profiles_df.withColumn(
            "divergence",
            reduce(add, map(divergence_term, COUNT_COLUMNS, population.shares)),
        )
        .withColumns(surprisals)
        .select(
            "day",
            "email",
            "total",
            expm1(expected_volume).alias("expected_total"),
            *surprisals,
            reduce(add, map(col, surprisals)).alias("score"),
        )
    )


def rank_anomalous_days(scored_df: DataFrame) -> DataFrame:
    """Rank days by descending score, adding the rank as ``place`` and the largest score component as ``reason``."""
    sort_order = (desc("score"), "day", "email")
    reasons = (
        struct(col(f"{kind}_surprise").alias("size"), lit(kind).alias("kind"))
        for kind in ("volume", "mix", "weekday")
    )
    return with_row_numbers(
        scored_df.withColumn("reason", greatest(*reasons)["kind"]), sort_order, "place"
    )


def _compute_population_stats(user_days_df: DataFrame) -> Row:
    """Return the mean volume, its between-user and within-user variance, and each action's share."""
    user_stats_df = user_days_df.groupBy("email").agg(
        avg("volume").alias("level"),
        (F.count("*") - 1).alias("freedom"),
        (var_pop("volume") * F.count("*")).alias("scatter"),
        *sum_counts(),
    )
    smoothed_counts = [coalesce(F.sum(column), lit(0)) + 1 for column in COUNT_COLUMNS]
    return user_stats_df.agg(
        coalesce(avg("level"), lit(0.0)).alias("level"),
        greatest(var_pop("level"), lit(_MIN_VARIANCE)).alias("level_variance"),
        greatest(
            try_divide(F.sum("scatter"), F.sum("freedom")), lit(_MIN_VARIANCE)
        ).alias("variance"),
        array(
            *(count / reduce(add, smoothed_counts) for count in smoothed_counts)
        ).alias("shares"),
    ).first()


def _leave_one_out_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value


def _shrink_to_prior(
    sample_sum: Column,
    sample_weight: Column,
    prior: Column | float,
    prior_weight: float,
) -> Column:
    return (sample_sum + prior * prior_weight) / (sample_weight + prior_weight)
