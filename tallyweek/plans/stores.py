"""Run the store load and export jobs on a data directory's tables and read back their output."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyweek.functions.counts import is_known_action, total_count
from tallyweek.functions.dates import (
    DAYS_PER_WEEK,
    DateLike,
    in_window,
    is_in_dates,
    parse_date,
)
from tallyweek.jobs.daily import store_counts, store_events
from tallyweek.jobs.erasure import erase_accounts
from tallyweek.jobs.exports import export_raw_log, export_report, raw_log_table
from tallyweek.jobs.handoff import publish_weekly_csv, write_daily_csv
from tallyweek.jobs.imports import repair_legacy_counts
from tallyweek.jobs.schedule import catch_up_weekly, resume_daily
from tallyweek.jobs.summaries import lifetime_store, upsert_lifetimes
from tallyweek.jobs.weekly import rebuild_reports, roll_forward, rolling_store
from tallyweek.operators.engagement import count_distinct_emails_per_day
from tallyweek.operators.rollups import (
    events_to_counts,
    consolidate,
    build_weekly_rollup,
    build_weekly_rollups,
)
from tallyweek.plans import sql
from tallyweek.plans.rollups import RAW_EVENTS_SQL, raw_events
from tallyweek.schemas import ACTION_LOG, COUNT_COLUMNS, DAILY_COUNTS, ERASURE_RECEIPT
from tallyweek.sources.literals import create_literal_df
from tallyweek.sources.tables import read_table
from tallyweek.storage.csv_files import weekly_csv_store
from tallyweek.storage.stores import daily_store, unrepaired_totals_table, weekly_store
from tallyweek.storage.tables import PartitionedTable, collect_partition_values
from tallyweek.storage.workspace import new_scratch_path


def daily_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the action log into the stored daily counts, overwriting overlapping day partitions."""
    daily_table = daily_store(spark, new_scratch_path(spark, "daily"))
    store_counts(read_table(spark, data_dir, "daily_counts"), daily_table)
    store_events(read_table(spark, data_dir, "action_log"), daily_table)
    return daily_table.read().select("day", "email", "origin", *COUNT_COLUMNS)


DAILY_STORE_MERGE_SQL = f"""
    select day, email, 'fresh' as origin, {sql.COUNT_AGGS} from action_log group by day, email
    union all
    select day, email, 'stored', {sql.SUM_AGGS} from daily_counts
    where day not in (select day from action_log) group by day, email
"""


def daily_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the daily counts for days with no successful daily run."""
    path = new_scratch_path(spark, "daily")
    resume_daily(
        read_table(spark, data_dir, "action_log"),
        read_table(spark, data_dir, "job_runs"),
        path,
    )
    return daily_store(spark, path).read().select(*DAILY_COUNTS.names)


DAILY_RESUME_SQL = f"""
    select day, email, {sql.COUNT_AGGS} from action_log
    where not exists (select 1 from job_runs where job = 'daily' and outcome = 'success' and date_arg = day::text)
    group by day, email
"""


def weekly_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the weekly reports whose scheduled runs failed or were skipped."""
    path = new_scratch_path(spark, "weekly")
    catch_up_weekly(
        read_table(spark, data_dir, "action_log"),
        read_table(spark, data_dir, "job_runs"),
        path,
    )
    return weekly_store(spark, path).read()


WEEKLY_CATCH_UP_SQL = f"""
    select target_date, email, {sql.COUNT_AGGS} from {sql.explode_target_dates("action_log")}
    where target_date <= (select max(day) + 1 from action_log) and not exists (
        select 1 from job_runs where job = 'weekly' and outcome = 'success' and date_arg = target_date::text
    )
    group by target_date, email
"""


def events_weekly_job(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[DateLike] = ("2024-01-15", "2024-02-03", "2023-06-01"),
) -> DataFrame:
    """Load product events into the daily store and build weekly reports for the target dates."""
    daily_table = daily_store(spark, new_scratch_path(spark, "daily"))
    weekly_table = weekly_store(spark, new_scratch_path(spark, "weekly"))
    store_events(raw_events(spark, data_dir), daily_table)
    rebuild_reports(daily_table, weekly_table, map(parse_date, targets))
    return weekly_table.read()


EVENTS_WEEKLY_JOB_SQL = f"""
    select target_date, email, {sql.COUNT_AGGS} from {sql.explode_target_dates(f"({RAW_EVENTS_SQL})")}
    where target_date in ('2024-01-15', '2024-02-03', '2023-06-01') group by target_date, email
"""


def legacy_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mislabelled count columns in legacy rollups, keeping only the total where the mapping is unknown."""
    daily_table = daily_store(spark, new_scratch_path(spark, "daily"))
    repair_legacy_counts(read_table(spark, data_dir, "legacy_counts"), daily_table.path)
    repaired_df = daily_table.read().withColumns(
        {"repaired": lit(True), "total": total_count()}
    )
    unrepaired_df = (
        unrepaired_totals_table(daily_table).read().withColumn("repaired", lit(False))
    )
    combined_df = repaired_df.unionByName(unrepaired_df, allowMissingColumns=True)
    return combined_df.select("day", "email", "repaired", *COUNT_COLUMNS, "total")


LEGACY_LABEL_REPAIR_SQL = f"""
    select day, email, repaired, if(repaired, stored.create_count, null) as create_count,
        if(repaired, stored.update_count, null) as read_count, if(repaired, stored.delete_count, null) as update_count,
        if(repaired, stored.read_count, null) as delete_count, total
    from (
        select day, email, {sql.SUM_AGGS}, sum({sql.TOTAL})::bigint as total from legacy_counts group by day, email
    ) stored join (
        select day, least(max(create_count), max(read_count), max(update_count), max(delete_count)) > 0 as repaired
        from legacy_counts group by day
    ) using (day)
"""


def weekly_roll_forward(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = "2024-09-03",
    advances: int = 7,
) -> DataFrame:
    """Compute the weekly reports after ``start`` incrementally, deriving each from the previous report."""
    start = parse_date(start)
    end = start + timedelta(advances)
    daily_table = daily_store(spark, new_scratch_path(spark, "daily"))
    rolling_path = new_scratch_path(spark, "rolling")
    store_counts(
        read_table(spark, data_dir, "daily_counts").filter(
            in_window(end, DAYS_PER_WEEK + advances)
        ),
        daily_table,
    )
    roll_forward(spark, daily_table.path, rolling_path, start, end)
    return rolling_store(spark, rolling_path).read().filter(col("target_date") > start)


WEEKLY_ROLL_FORWARD_SQL = f"""
    select target_date, email, count(distinct day) as active_days, {sql.SUM_AGGS} from {sql.explode_target_dates("daily_counts")}
    where target_date between '2024-09-04' and '2024-09-10' group by target_date, email
"""


def user_lifetime_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lifetime row per email from the stored daily counts, then upsert counts from the action log."""
    events = read_table(spark, data_dir, "action_log")
    path = new_scratch_path(spark, "lifetimes")
    is_superseded = is_in_dates("day", collect_partition_values(events, "day"))
    upsert_lifetimes(
        read_table(spark, data_dir, "daily_counts").filter(~is_superseded), path
    )
    upsert_lifetimes(events_to_counts(events), path)
    return lifetime_store(spark, path).read().drop("bucket")


USER_LIFETIME_UPSERT_SQL = f"""
    select email, min(day) as first_day, max(day) as last_day, count(*) as active_days, {sql.SUM_AGGS}
    from ({DAILY_STORE_MERGE_SQL}) group by email
"""


def csv_handoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily CSV files, aggregate them into weekly CSV reports and read the reports back."""
    daily_dir = new_scratch_path(spark, "daily-csv")
    weekly_dir = new_scratch_path(spark, "weekly-csv")
    write_daily_csv(read_table(spark, data_dir, "action_log"), daily_dir)
    publish_weekly_csv(spark, daily_dir, weekly_dir)
    return weekly_csv_store(spark, weekly_dir).read()


WEEKLY_REPORTS_OF_LOG_SQL = f"""
    select target_date, email, {sql.COUNT_AGGS} from {sql.explode_target_dates("action_log")} group by target_date, email
"""


def account_erasure_job(
    spark: SparkSession,
    data_dir: str,
    addresses: Sequence[str] = ("sweeperbot@postbox.example",),
    domains: Sequence[str] = ("firm00.example",),
) -> DataFrame:
    """Erase accounts from the three stores and return the receipt with per-partition stats on the remaining rows."""
    daily_counts = read_table(spark, data_dir, "daily_counts")
    events_table = PartitionedTable(
        spark, new_scratch_path(spark, "events"), ACTION_LOG, "day"
    )
    daily_table = daily_store(spark, new_scratch_path(spark, "daily"))
    weekly_table = weekly_store(spark, new_scratch_path(spark, "weekly"))
    events_table.replace(read_table(spark, data_dir, "action_log"), regroup=False)
    daily_table.replace(daily_counts, regroup=False)
    weekly_table.replace(build_weekly_rollups(consolidate(daily_counts)))

    stores = {"events": events_table, "daily": daily_table, "weekly": weekly_table}
    receipt_df = create_literal_df(
        spark,
        ERASURE_RECEIPT,
        list(map(vars, erase_accounts(stores, addresses, domains))),
    )

    def read_store_rows(name: str, store: PartitionedTable) -> DataFrame:
        total = (
            is_known_action().cast("long") if store is events_table else total_count()
        )
        return (
            store.read()
            .select(lit(name), store.key, "email", total)
            .toDF("store", "day", "email", "total")
        )

    remaining_df = reduce(
        DataFrame.union, map(read_store_rows, stores, stores.values())
    )
    join_keys = ["store", "day"]
    partition_stats = remaining_df.groupBy(join_keys).agg(
        count("*").alias("kept_rows"), F.sum("total").alias("kept_total")
    )
    email_counts = count_distinct_emails_per_day(
        remaining_df, within=["store"]
    ).withColumnRenamed("emails", "kept_emails")
    joined_df = (
        receipt_df.join(partition_stats, join_keys, "left")
        .join(email_counts, join_keys, "left")
        .fillna(0)
    )
    return joined_df.select(
        *receipt_df.columns, "kept_rows", "kept_emails", "kept_total"
    )


ERASURE_RECEIPT_SQL = f"""
    with stored as (
        select 'events' as store, day, email, coalesce(action in {sql.KNOWN_ACTIONS}, false)::int as total from action_log
        union all
        select 'daily', day, email, {sql.TOTAL} from daily_counts
        union all
        select 'weekly', target_date, email, sum({sql.TOTAL}) from {sql.explode_target_dates("daily_counts")} group by all
    ), judged as (
        select *, coalesce(plain = 'sweeperbot@postbox.example' or ends_with(plain, '@firm00.example'), false) as erased
        from (select *, translate(trim(email, ' '), {sql.UPPER}, {sql.LOWER}) as plain from stored)
    )
    select store, day, count(*) filter (where erased) as erased_rows, count(*) filter (where not erased) as kept_rows,
        count(distinct email) filter (where not erased) as kept_emails, sum(if(erased, 0, total))::bigint as kept_total
    from judged group by store, day
"""


def raw_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the action log as raw log files and return the written lines."""
    path = new_scratch_path(spark, "raw-log")
    export_raw_log(read_table(spark, data_dir, "action_log"), path)
    return raw_log_table(spark, path).read()


RAW_LOG_EXPORT_SQL = r"""
    select day, concat(email, ',', action, ',', strftime(dt, '%Y-%m-%d %H:%M:%S')) as line
    from action_log where not regexp_matches(concat(email, action), '[,\r\n]')
"""


def weekly_report_export(
    spark: SparkSession, data_dir: str, target: DateLike = "2024-09-10"
) -> DataFrame:
    """Export a weekly report as a single sorted CSV file and return its numbered lines."""
    report = build_weekly_rollup(read_table(spark, data_dir, "daily_counts"), target)
    return export_report(report, new_scratch_path(spark, "reports"), target)


WEEKLY_REPORT_EXPORT_SQL = rf"""
    with report as (
        select email, {sql.SUM_AGGS} from daily_counts
        where day between '2024-09-03' and '2024-09-09' and email is not null group by email
    )
    select 1 + row_number() over (order by email) as line_no,
        concat_ws(
            ',', if(regexp_matches(email, '^$|[,"\r\n]'), '"' || replace(email, '"', '""') || '"', email), {sql.COUNT_COLUMN_LIST}
        ) as line
    from report
    union all
    select distinct 1, 'email,create_count,read_count,update_count,delete_count' from report
"""
