"""Differences between two rollups of the same dates.

One side is negated, then both are unioned and summed in a single aggregation. This takes one shuffle
instead of two plus a join, and matches emails null-safely.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tallyweek.schemas import COUNT_COLUMNS, DELTA_COLUMNS

CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def compare_counts(
    before_df: DataFrame, after_df: DataFrame, date_column: str = "day"
) -> DataFrame:
    """Return the ``change_type`` and count deltas (after - before) per date and email. Duplicate rows are summed."""

    def to_signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
        deltas = (
            (sign * col(count)).alias(delta)
            for count, delta in zip(COUNT_COLUMNS, DELTA_COLUMNS)
        )
        return counts_df.select(date_column, "email", lit(sign).alias("sign"), *deltas)

    change_type = (
        when(F.min("sign") > 0, "added")
        .when(F.max("sign") < 0, "removed")
        .when(reduce(or_, (F.sum(delta) != 0 for delta in DELTA_COLUMNS)), "changed")
        .otherwise("unchanged")
    )
    return (
        to_signed_deltas(before_df, -1)
        .unionByName(to_signed_deltas(after_df, 1))
        .groupBy(date_column, "email")
        .agg(
            change_type.alias("change_type"),
            *(F.sum(delta).alias(delta) for delta in DELTA_COLUMNS),
        )
    )


def summarize_changes(changes_df: DataFrame, date_column: str = "day") -> DataFrame:
    """Per date, count the emails of each change type and sum the count deltas."""
    return changes_df.groupBy(date_column).agg(
        *(
            count_if(col("change_type") == change_type).alias(f"{change_type}_emails")
            for change_type in CHANGE_TYPES
        ),
        *(F.sum(delta).alias(delta) for delta in DELTA_COLUMNS),
    )
