"""Audits of files, events, deliveries and job runs."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.operators import completeness, file_audits, quality, runs
from tallyweek.plans import sql
from tallyweek.schemas import QUARANTINED_LINES
from tallyweek.sources.files import filter_dated_lines
from tallyweek.sources.raw_log import malformed_lines
from tallyweek.sources.tables import read_table
from tallyweek.storage.tables import PartitionedTable
from tallyweek.storage.workspace import new_scratch_path


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each malformed log line with its location and rejection reason, so the producer can fix it."""
    table = PartitionedTable(
        spark, new_scratch_path(spark, "quarantine"), QUARANTINED_LINES, "day"
    )
    table.replace(
        filter_dated_lines(malformed_lines(read_table(spark, data_dir, "log_lines")))
    )
    return table.read()


MALFORMED_LINE_REPORT_SQL = f"""
    select folder, day, line_no, reason, field_count, line from {sql.LOG_EVENTS} where reason is not null
"""


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the log files in each folder as usable, empty, misnamed or missing."""
    return file_audits.audit_input_files(read_table(spark, data_dir, "log_lines"))


INPUT_FILE_AUDIT_SQL = f"""
    with files as (
        select folder, file_name, {sql.file_day()} as day, count(*) as line_count,
            count(*) filter (where replace(line, ' ', '') <> '') as event_lines
        from log_lines group by folder, file_name
    )
    select folder, file_name, day,
        case when day is null then 'misnamed' when event_lines = 0 then 'empty' else 'ok' end as status,
        line_count, event_lines
    from files
    union all
    select folder, date || '.csv', date, 'missing', 0, 0
    from (select distinct folder from files) known, {sql.date_series("min(day)", "max(day)", "files")}
    where not exists (select 1 from files where files.folder = known.folder and files.day = date)
"""


def rollup_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily rollup file headers for schema drift."""
    return file_audits.audit_rollup_headers(read_table(spark, data_dir, "rollup_lines"))


ROLLUP_HEADER_AUDIT_SQL = f"""
    with files as (
        select folder, day, arg_min(line, line_no) as header, bool_and(line = '') as blank,
            count(*) filter (where line <> '' and line_no > first_no) as data_lines
        from (select *, min(line_no) over (partition by folder, day) as first_no from {sql.dated_lines("rollup_lines")})
        group by folder, day
    ), uses as (
        select *, len(list_filter(string_split(header, ','), lambda field: field = name)) as times
        from files, (values (1, 'email'), (2, 'create_count'), (3, 'read_count'), (4, 'update_count'),
            (5, 'delete_count')) declared(place, name)
    )
    select folder, day, header,
        case when blank then 'empty' when header = string_agg(name, ',' order by place) then 'exact'
            when bool_and(times = 1) then 'by_name' else 'unusable' end as status,
        coalesce(string_agg(name, ',' order by place) filter (where times = 0), '') as missing_names, data_lines
    from uses group by folder, day, header, blank, data_lines
"""


def run_argument_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested run's job and date, and report its input size."""
    return runs.check_run_arguments(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "action_log"),
    )


RUN_ARGUMENT_CHECK_SQL = f"""
    with bounded as (
        select run_id, job, date - case job when 'daily' then 0 when 'weekly' then 7 end as first_day,
            date - case job when 'daily' then 0 when 'weekly' then 1 end as last_day
        from (select *, {sql.try_parse_date("date_arg")} as date from job_runs)
    )
    select run_id,
        case when job not in ('daily', 'weekly') then 'bad_job' when first_day is null then 'bad_date'
            when count(day) = 0 then 'no_data' else 'ready' end as status,
        first_day, last_day,
        case when first_day is not null then count(distinct day) end as days_present,
        case when first_day is not null then count(day) end as input_rows
    from bounded left join action_log on day between first_day and last_day
    group by run_id, job, first_day, last_day
"""


def unlisted_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with a null or unknown action, which the rollups do not count."""
    return quality.count_unknown_actions(read_table(spark, data_dir, "action_log"))


UNLISTED_ACTIONS_SQL = f"""
    select day, action, count(*) as n, count(distinct email) as emails
    from action_log where action is null or action not in {sql.KNOWN_ACTIONS} group by day, action
"""


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null values, invalid values, date mismatches and duplicate rows per day."""
    return quality.build_daily_quality_report(read_table(spark, data_dir, "action_log"))


DAILY_QUALITY_REPORT_SQL = f"""
    select day, count(*) as row_count, count(*) - count(email) as null_emails,
        count(*) - count(action) as null_actions, count(*) - count(dt) as null_times,
        count(*) filter (
            where email like '% %' or len(string_split(email, '@')) <> 2 or email like '@%' or email like '%@'
        ) as odd_emails,
        count(*) filter (where action not in {sql.KNOWN_ACTIONS}) as unlisted_actions,
        count(*) filter (where dt::date <> day) as off_day_rows,
        count(*) - count(distinct row(email, action, dt)) as surplus_rows
    from action_log group by day
"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of lag, in days, between event time and source file date."""
    return quality.audit_late_events(read_table(spark, data_dir, "action_log"))


LATE_EVENT_AUDIT_SQL = """
    select day, day - dt::date as lag_days, count(*) as n, count(distinct email) as emails,
        count(*) / sum(count(*)) over (partition by day) as share
    from action_log group by day, lag_days
"""


def stored_day_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored daily counts with counts recomputed from the event log, for days present in both."""
    daily, events = (
        read_table(spark, data_dir, name) for name in ("daily_counts", "action_log")
    )
    return quality.reconcile_stored_days(daily, events)


STORED_DAY_RECONCILIATION_SQL = sql.change_summary(
    f"select day, email, {sql.SUM_AGGS} from daily_counts where day in (select day from action_log) group by day, email",
    f"select day, email, {sql.COUNT_AGGS} from action_log where day in (select day from daily_counts) group by day, email",
    "day",
)


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events, which inflate the counts."""
    return quality.find_duplicate_events(read_table(spark, data_dir, "action_log"))


REPEATED_EVENTS_SQL = """
    select email, action, dt, count(*) as copies, count(distinct day) as day_count,
        min(day) as first_day, max(day) as last_day
    from action_log where dt is not null group by email, action, dt having count(*) > 1
"""


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored days as likely incomplete when their user count is far below the baseline for that weekday."""
    return completeness.check_daily_volumes(read_table(spark, data_dir, "daily_counts"))


DAILY_VOLUME_CHECK_SQL = f"""
    with sizes as (select day, count(distinct email) as emails from daily_counts group by day)
    select day, coalesce(found, 0) as emails, usual_emails,
        case when found is null then 'missing' when usual_emails is null then 'unknown'
            when found < 0.7::double * usual_emails then 'low' else 'ok' end as status
    from (
        select date as day, (select emails from sizes where sizes.day = date) as found,
            (select median(emails) from sizes where date - sizes.day in (7, 14, 21, 28)) as usual_emails
        from {sql.date_series("min(day)", "max(day)", "sizes")}
    )
"""


def delivery_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag empty or truncated redeliveries that would cause data loss when they overwrite their day."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("action_log", "deliveries", "resent_log")
    )
    return completeness.check_delivery_sizes(*inputs)


DELIVERY_SIZE_CHECK_SQL = f"""
    with sized as (
        select *, (select count(*) from resent_log r where r.delivery_id = d.delivery_id) as events from deliveries d
    )
    select *, case when events = 0 then 'empty' when earlier_events = 0 then 'new_day'
        when events < 0.8::double * earlier_events then 'cut_short' else 'ok' end as status
    from (
        select delivery_id, day, delivery_id in (select delivery_id from {sql.LATEST_DELIVERIES}) as in_force, events,
            greatest(
                (select count(*) from action_log where action_log.day = this.day),
                (
                    select max(events) from sized other where other.day = this.day
                        and (other.received_at, other.delivery_id) < (this.received_at, this.delivery_id)
                )
            ) as earlier_events
        from sized this
    )
"""


def premature_weekly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly runs that published before all their days were rolled up, and count the events they missed."""
    job_runs, events = (
        read_table(spark, data_dir, name) for name in ("job_runs", "action_log")
    )
    return completeness.find_premature_weekly_runs(job_runs, events)


PREMATURE_WEEKLY_RUNS_SQL = f"""
    select run_id, target_date,
        string_agg(distinct day::text, ', ' order by day::text) filter (where missed) as missed_days,
        count(*) filter (where missed) as missed_events, count(*) as week_events
    from (
        select run_id, target_date, day, not exists (
            select 1 from job_runs daily where daily.job = 'daily' and daily.outcome = 'success'
                and daily.date_arg = day::text and daily.started_at < weekly.started_at
        ) as missed
        from (select *, {sql.try_parse_date("date_arg")} as target_date from job_runs) weekly
        join action_log on day between target_date - 7 and target_date - 1
        where job = 'weekly' and outcome = 'success'
    )
    group by run_id, target_date having bool_or(missed)
"""
