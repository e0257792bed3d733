"""Run each streaming job over all available data in a data directory and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyweek.plans import sql
from tallyweek.plans.behaviour import USER_SESSIONS_SQL
from tallyweek.schemas import COUNT_COLUMNS, DAILY_COUNTS
from tallyweek.sources.tables import read_table, stream_table
from tallyweek.storage.stores import daily_store, weekly_store
from tallyweek.storage.workspace import new_scratch_path
from tallyweek.streaming import activity, closed_days, rollups
from tallyweek.streaming.batches import StreamRun


def _create_stream_run(spark: SparkSession) -> tuple[str, StreamRun]:
    scratch_dir = new_scratch_path(spark, "stream")
    return f"{scratch_dir}/table", StreamRun(f"{scratch_dir}/checkpoint")


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily store from streamed events. The result matches the batch daily rollup."""
    path, run = _create_stream_run(spark)
    rollups.keep_daily_store(
        stream_table(spark, data_dir, "action_log"), path, run
    ).awaitTermination()
    return daily_store(spark, path).read().select(*DAILY_COUNTS.names)


def stream_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly store from streamed daily counts. The result matches the batch reports for all target dates."""
    path, run = _create_stream_run(spark)
    rollups.keep_weekly_store(
        stream_table(spark, data_dir, "daily_counts"), path, run
    ).awaitTermination()
    return weekly_store(spark, path).read()


def stream_day_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream resent events and return the daily counts from each day's latest delivery."""
    path, run = _create_stream_run(spark)
    resent_events = stream_table(spark, data_dir, "resent_log")
    read_deliveries = partial(read_table, spark, data_dir, "deliveries")
    rollups.stream_latest_deliveries(
        resent_events, read_deliveries, path, run
    ).awaitTermination()
    return (
        daily_store(spark, path)
        .read()
        .select("day", "email", "delivery_id", *COUNT_COLUMNS)
    )


LATEST_DELIVERY_ROLLUP_SQL = f"""
    select day, email, delivery_id, {sql.COUNT_AGGS} from resent_log join {sql.LATEST_DELIVERIES} using (delivery_id)
    group by day, email, delivery_id
"""


def stream_distinct_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed events and count them per clock hour and action."""
    path, run = _create_stream_run(spark)
    activity.keep_distinct_hourly_counts(
        stream_table(spark, data_dir, "action_log"), path, run
    ).awaitTermination()
    return activity.hourly_store(spark, path).read().drop("month")


DISTINCT_HOURLY_COUNTS_SQL = f"""
    select date_trunc('hour', dt) as hour_start, action, count(*) as n
    from (select distinct email, action, dt from action_log where dt is not null and action in {sql.KNOWN_ACTIONS})
    group by hour_start, action
"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user sessions from streamed events, which may arrive out of order."""
    path, run = _create_stream_run(spark)
    activity.keep_sessions(
        stream_table(spark, data_dir, "action_log"), path, run
    ).awaitTermination()
    return activity.read_sessions(spark, path)


SESSION_SPANS_SQL = (
    f"select email, session_start, session_end, event_count from ({USER_SESSIONS_SQL})"
)


def stream_latest_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest action and its timestamp from streamed events, which may arrive out of order."""
    path, run = _create_stream_run(spark)
    activity.keep_latest_actions(
        stream_table(spark, data_dir, "action_log"), path, run
    ).awaitTermination()
    return activity.latest_action_store(spark, path).read().drop("bucket")


LATEST_ACTIONS_SQL = f"""
    select email, max(dt) as last_dt, last(action order by dt, {sql.ACTION_ORDER}) as last_action,
        count(*) as event_count
    from action_log where email is not null and dt is not null and action in {sql.KNOWN_ACTIONS} group by email
"""


def stream_closed_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per event-time day, email and status: ``published`` at day close, still ``open``, or ``late``."""
    path, run = _create_stream_run(spark)
    closed_days.publish_closed_days(
        stream_table(spark, data_dir, "action_log"), path, run
    ).awaitTermination()
    return closed_days.ClosedDayTables.at(spark, path).balance()


# Assumes batches arrive in file-day order: no event is in a later batch than an event from a later file day.
CLOSED_DAY_BALANCE_SQL = f"""
    select event_day, email, {sql.COUNT_AGGS}, status from (
        select *, case when day > event_day + 2 then 'late' when max(day) over () > event_day + 2 then 'published'
            else 'open' end as status
        from (select *, coalesce(dt::date, day) as event_day from action_log)
    )
    group by event_day, email, status
"""
