"""Sessionization: group each user's events into sessions separated by inactivity gaps.

``session_window`` would sort all of a service account's events in one task. Instead, events are
pre-aggregated into time buckets as long as the session gap. Events in a bucket always share a session,
so the per-email sort sees one row per bucket (at most 48 a day by default), regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyweek.functions.counts import count_actions
from tallyweek.functions.times import MINUTE, seconds_interval, tumbling_window_start

SESSION_GAP_SECONDS = 30 * MINUTE

_SPAN_COLUMNS = ("email", "session_start", "session_end")


def sessionize_events(
    events: DataFrame, max_pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session with event counts. A gap of exactly ``max_pause`` seconds does not end a session."""
    return join_spans(build_partial_sessions(events, max_pause), max_pause)


def build_partial_sessions(
    events: DataFrame, max_pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate events into partial sessions with a start, end and counts per email and time bucket."""
    return (
        events.dropna(subset=["email", "dt"])
        .groupBy("email", tumbling_window_start("dt", max_pause).alias("slice"))
        .agg(
            F.min("dt").alias("session_start"),
            F.max("dt").alias("session_end"),
            count("*").alias("event_count"),
            *count_actions(),
        )
        .drop("slice")
    )


def join_spans(
    spans: DataFrame, max_pause: int = SESSION_GAP_SECONDS, within: Sequence[str] = ()
) -> DataFrame:
    """Merge each email's spans that overlap or are at most ``max_pause`` seconds apart, summing the other columns.

    ``within`` lists additional partition columns; spans are never merged across them.
    """
    span_window = Window.partitionBy("email", *within).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", col("session_start") - prev_max_end > seconds_interval(max_pause)
        )
        .withColumn("session", count_if("opens").over(span_window))
        .groupBy("email", *within, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(
                F.sum(column).alias(column)
                for column in spans.columns
                if column not in (*_SPAN_COLUMNS, *within)
            ),
        )
        .drop("session")
    )
