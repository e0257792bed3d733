"""Expressions over the four known actions and their count columns."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_distinct,
    expr,
    get,
    lit,
    when,
)

from tallyweek.functions.times import micros_since_origin
from tallyweek.schemas import ACTIONS, COUNT_COLUMNS

WORD_BITS = 64
_MAX_MASK_BITS = 8 * WORD_BITS


def is_known_action() -> Column:
    """Return whether ``action`` exactly matches a known action, or null for a null action."""
    return col("action").isin(*ACTIONS)


def action_rank() -> Column:
    """Return the zero-based index of ``action`` in ``ACTIONS``, or null for an unknown action."""
    return coalesce(
        *(when(col("action") == name, rank) for rank, name in enumerate(ACTIONS))
    )


def action_from_rank(rank: Column) -> Column:
    """Return the action with the given rank. This is the inverse of ``action_rank``."""
    return get(lit(list(ACTIONS)), rank.cast("int"))


def event_sort_key(time_column: str) -> Column:
    """Return a numeric key that sorts events with known actions by time, then action.

    The key modulo four is the action's rank. Spark sorts and aggregates a number much faster than a struct.
    """
    return micros_since_origin(time_column) * len(ACTIONS) + action_rank()


def count_actions() -> list[Column]:
    """Return aggregate expressions that compute the four count columns from events.

    Conditional counts, unlike a filter or a pivot, keep a row of zeros for an email that has only
    unknown actions and need just one shuffle.
    """
    return [
        expr(f"count_if(action = '{name}') as {column}")
        for name, column in zip(ACTIONS, COUNT_COLUMNS)
    ]


def sum_counts() -> list[Column]:
    """Return aggregate expressions that sum the four count columns of pre-aggregated rows."""
    return [expr(f"sum({column}) as {column}") for column in COUNT_COLUMNS]


def total_count() -> Column:
    """Return the sum of a row's four counts."""
    return expr(" + ".join(COUNT_COLUMNS))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def count_distinct_offsets(offset: Column, span: int) -> Column:
    """Compute the exact distinct count of offsets from 0 to ``span`` - 1, ignoring those out of range.

    Short spans are counted in a bit mask, which avoids the second shuffle of ``count_distinct``.
    """
    if span > _MAX_MASK_BITS:
        return count_distinct(when(offset.between(0, span - 1), offset))
    masks = (
        bit_or(
            when(
                offset.between(start, min(start + WORD_BITS, span) - 1),
                bit_mask(offset),
            ).otherwise(0)
        )
        for start in range(0, span, WORD_BITS)
    )
    return reduce(add, map(bit_count, masks)).cast("long")
