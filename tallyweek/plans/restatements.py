"""Apply late-arriving and corrected daily data, and audit the resulting changes."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.functions.dates import targets_affected_by
from tallyweek.jobs.daily import store_events
from tallyweek.jobs.restatement import (
    apply_deliveries,
    history_store,
    restate,
    write_history,
)
from tallyweek.jobs.weekly import rebuild_reports
from tallyweek.operators import deliveries as versions
from tallyweek.plans import sql
from tallyweek.sources.tables import read_table
from tallyweek.storage.stores import daily_store, weekly_store
from tallyweek.storage.workspace import new_scratch_path

_CORRECTED_LOG = f"""(
    select day, email, action, null::bigint as delivery_id from action_log where day not in (select day from deliveries)
    union all
    select day, email, action, delivery_id from resent_log join {sql.LATEST_DELIVERIES} using (delivery_id)
)"""


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("action_log", "deliveries", "resent_log")
    ]


def resent_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily store from the original log, overwrite the resent partitions and return its rows."""
    events, deliveries, resent_events = _read_inputs(spark, data_dir)
    daily_table = daily_store(spark, new_scratch_path(spark, "daily"))
    store_events(events, daily_table)
    apply_deliveries(deliveries, resent_events, daily_table.path)
    return daily_table.read().drop("origin")


RESENT_DAY_REFRESH_SQL = f"""
    select day, email, {sql.COUNT_AGGS}, delivery_id from {_CORRECTED_LOG} group by day, email, delivery_id
"""


def resent_week_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate and return the weekly reports whose window includes a resent day."""
    events, deliveries, resent_events = _read_inputs(spark, data_dir)
    daily_table = daily_store(spark, new_scratch_path(spark, "daily"))
    weekly_table = weekly_store(spark, new_scratch_path(spark, "weekly"))
    rebuild_reports(
        daily_table,
        weekly_table,
        targets_affected_by(store_events(events, daily_table).partitions),
    )
    return weekly_table.read(
        restate(
            deliveries, resent_events, daily_table.path, weekly_table.path
        ).restated_targets
    )


RESENT_WEEK_REFRESH_SQL = f"""
    select target_date, email, {sql.COUNT_AGGS} from {sql.explode_target_dates(_CORRECTED_LOG)}
    where target_date in (select target_date from {sql.explode_target_dates("deliveries")}) group by target_date, email
"""


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count deltas for the daily rows that resent data adds, removes or changes."""
    return versions.compute_restatement_diff(*_read_inputs(spark, data_dir))


RESTATEMENT_DIFF_SQL = f"""
    with old as (select day, email, {sql.COUNT_AGGS} from action_log group by day, email),
        new as (select day, email, {sql.COUNT_AGGS} from {_CORRECTED_LOG} group by day, email)
    select * from (
        select coalesce(old.day, new.day) as day, coalesce(old.email, new.email) as email,
            case when old.day is null then 'added' when new.day is null then 'removed'
                else 'changed' end as change_type,
            coalesce(new.create_count, 0) - coalesce(old.create_count, 0) as create_delta,
            coalesce(new.read_count, 0) - coalesce(old.read_count, 0) as read_delta,
            coalesce(new.update_count, 0) - coalesce(old.update_count, 0) as update_delta,
            coalesce(new.delete_count, 0) - coalesce(old.delete_count, 0) as delete_delta
        from old full join new on old.day = new.day and old.email is not distinct from new.email
    )
    where change_type <> 'changed' or [create_delta, read_delta, update_delta, delete_delta] <> [0, 0, 0, 0]
"""


def daily_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each daily row with its validity interval (SCD Type 2)."""
    path = new_scratch_path(spark, "history")
    write_history(*_read_inputs(spark, data_dir), path)
    return history_store(spark, path).read()


DAILY_COUNT_HISTORY_SQL = f"""
    with versions as (
        select *, row_number() over (partition by day order by received_at, delivery_id) as version from deliveries
    ), counted as (
        select day, email, version, {sql.COUNT_AGGS} from (
            select day, email, action, 0 as version from action_log
            union all
            select day, email, action, version from resent_log join versions using (delivery_id)
        ) group by day, email, version
    ), runs as (
        select day, email, {sql.COUNT_COLUMN_LIST}, min(version) as first_version, max(version) as last_version from (
            select *, version - row_number() over (partition by day, email, {sql.COUNT_COLUMN_LIST} order by version) as run
            from counted
        ) group by day, email, {sql.COUNT_COLUMN_LIST}, run
    )
    select day, email, first_version,
        (select received_at from versions v where v.day = runs.day and version = first_version) as valid_from,
        (select received_at from versions v where v.day = runs.day and version = last_version + 1) as valid_to,
        {sql.COUNT_COLUMN_LIST}
    from runs
"""


def weekly_as_of_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each successful weekly run's report from the data available as of its start time."""
    return versions.build_weekly_reports_as_of_runs(
        read_table(spark, data_dir, "job_runs"), *_read_inputs(spark, data_dir)
    )


WEEKLY_AS_OF_RUN_SQL = f"""
    with reads as (
        select *, target_date - unnest([1, 2, 3, 4, 5, 6, 7]) as day
        from (select *, {sql.try_parse_date("date_arg")} as target_date from job_runs)
        where job = 'weekly' and outcome = 'success' and target_date is not null
    ), seen as (
        select *, (
            select delivery_id from deliveries where deliveries.day = reads.day and received_at <= started_at
            order by received_at desc, delivery_id desc limit 1
        ) as delivery_id
        from reads
    )
    select run_id, target_date, email, {sql.COUNT_AGGS} from (
        select run_id, target_date, email, action from seen join action_log using (day) where delivery_id is null
        union all
        select run_id, target_date, email, action from seen join resent_log using (delivery_id)
    ) group by run_id, target_date, email
"""


def stale_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published reports made stale by resent data and summarize the impact of restating each."""
    return versions.find_stale_reports(
        read_table(spark, data_dir, "job_runs"), *_read_inputs(spark, data_dir)
    )


_STALE_RUNS = f"""(
    select * from (
        select *, {sql.try_parse_date("date_arg")} as target_date from job_runs where job = 'weekly' and outcome = 'success'
        qualify row_number() over (partition by date_arg order by started_at desc, run_id desc) = 1
    )
    where exists (select 1 from deliveries where target_date - day between 1 and 7 and received_at > started_at)
)"""

STALE_WEEKLY_REPORTS_SQL = sql.change_summary(
    f"select * from ({WEEKLY_AS_OF_RUN_SQL}) where run_id in (select run_id from {_STALE_RUNS})",
    f"select * from ({RESENT_WEEK_REFRESH_SQL}) where target_date in (select target_date from {_STALE_RUNS})",
    "target_date",
)
