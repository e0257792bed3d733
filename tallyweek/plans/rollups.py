"""Daily and weekly rollups, and the date coverage of their inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweek.functions.dates import DateLike, in_window, parse_date
from tallyweek.operators import coverage, rollups
from tallyweek.plans import sql
from tallyweek.sources.product_events import to_action_log
from tallyweek.sources.synthetic import pseudonymize_events
from tallyweek.sources.tables import read_table


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the action log into CRUD counts per day and email."""
    return rollups.daily_rollup(read_table(spark, data_dir, "action_log"))


def daily_rollup_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup by pivoting the long-format counts, as their downstream consumers do."""
    return rollups.pivot_counts(daily_counts_long(spark, data_dir))


DAILY_ROLLUP_SQL = (
    f"select day, email, {sql.COUNT_AGGS} from action_log group by day, email"
)


def daily_rollup_one_day(
    spark: SparkSession, data_dir: str, day: DateLike = "2024-09-20"
) -> DataFrame:
    """Build the rollup for a single day of the action log."""
    events = read_table(spark, data_dir, "action_log")
    return rollups.daily_rollup(events.filter(col("day") == parse_date(day))).drop(
        "day"
    )


DAILY_ROLLUP_ONE_DAY_SQL = f"select email, {sql.COUNT_AGGS} from action_log where day = '2024-09-20' group by email"


def daily_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day, email and action, including unknown actions."""
    return rollups.build_daily_counts_long(read_table(spark, data_dir, "action_log"))


DAILY_COUNTS_LONG_SQL = "select day, email, action, count(*) as n from action_log group by day, email, action"


def event_time_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup by event time instead of source file date."""
    return rollups.build_event_time_daily_rollup(
        read_table(spark, data_dir, "action_log")
    )


EVENT_TIME_DAILY_ROLLUP_SQL = f"""
    select event_day, email, {sql.COUNT_AGGS}, count(*) filter (where day <> event_day) as moved_rows
    from (select *, coalesce(dt::date, day) as event_day from action_log)
    group by event_day, email
"""


def deduplicated_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup from deduplicated events, counting each on the day it first arrived."""
    return rollups.build_deduplicated_daily_rollup(
        read_table(spark, data_dir, "action_log")
    )


DEDUPLICATED_DAILY_ROLLUP_SQL = f"""
    select day, email, {sql.COUNT_AGGS} from (
        select * from action_log
        qualify dt is null or row_number() over (partition by email, action, dt order by day) = 1
    )
    group by day, email
"""


def weekly_rollup(
    spark: SparkSession, data_dir: str, target: DateLike = "2024-09-21"
) -> DataFrame:
    """Build the target date's weekly report directly from the action log."""
    return rollups.build_weekly_rollup_from_events(
        read_table(spark, data_dir, "action_log"), target
    )


WEEKLY_ROLLUP_SQL = f"""
    select email, {sql.COUNT_AGGS} from action_log where day between '2024-09-14' and '2024-09-20' group by email
"""


def normalized_weekly_rollup(
    spark: SparkSession, data_dir: str, target: DateLike = "2024-09-21"
) -> DataFrame:
    """Build a weekly report after trimming and case-normalizing emails and actions."""
    return rollups.build_normalized_weekly_rollup(
        read_table(spark, data_dir, "action_log"), target
    )


NORMALIZED_WEEKLY_ROLLUP_SQL = f"""
    select email, {sql.COUNT_AGGS}, count(distinct spelling) as spellings
    from (
        select nullif(translate(trim(email, ' '), {sql.UPPER}, {sql.LOWER}), '') as email, email as spelling,
            translate(trim(action, ' '), {sql.LOWER}, {sql.UPPER}) as action
        from action_log where day between '2024-09-14' and '2024-09-20'
    )
    group by email
"""


def weekly_rollup_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly report for every target date from the stored daily counts."""
    return rollups.build_weekly_rollups(
        rollups.consolidate(read_table(spark, data_dir, "daily_counts"))
    )


WEEKLY_ROLLUP_ALL_TARGETS_SQL = f"""
    select target_date, email, {sql.SUM_AGGS} from {sql.explode_target_dates("daily_counts")} group by target_date, email
"""


def rollup_union_all(
    spark: SparkSession, data_dir: str, target: DateLike = "2024-09-14"
) -> DataFrame:
    """Union the stored daily counts with the action log's daily rollup, filtered to the report window."""
    stored_counts = read_table(spark, data_dir, "daily_counts")
    fresh_counts = daily_rollup(spark, data_dir)
    return rollups.union_daily_counts([stored_counts, fresh_counts]).filter(
        in_window(target)
    )


ROLLUP_UNION_ALL_SQL = f"""
    select day, email, {sql.COUNT_COLUMN_LIST} from (select * from daily_counts union all by name {DAILY_ROLLUP_SQL})
    where day between '2024-09-07' and '2024-09-13'
"""


def weekly_rollup_gap(
    spark: SparkSession, data_dir: str, target: DateLike = "2024-07-16"
) -> DataFrame:
    """Build a weekly report from the stored daily counts, skipping missing days."""
    return rollups.build_weekly_rollup(
        read_table(spark, data_dir, "daily_counts"), target
    )


WEEKLY_ROLLUP_GAP_SQL = f"""
    select email, {sql.SUM_AGGS} from daily_counts where day between '2024-07-09' and '2024-07-15' group by email
"""


def day_coverage(
    spark: SparkSession, data_dir: str, target: DateLike = "2024-07-16"
) -> DataFrame:
    """Return the seven days in the report window and whether each has data."""
    return coverage.compute_day_coverage(
        read_table(spark, data_dir, "daily_counts"), target
    )


DAY_COVERAGE_SQL = """
    select day, day in (select day from daily_counts) as has_data
    from (select date '2024-07-16' - unnest([1, 2, 3, 4, 5, 6, 7]) as day)
"""


def missing_days(
    spark: SparkSession, data_dir: str, target: DateLike = "2024-07-16"
) -> DataFrame:
    """Return the days in the report window that have no data."""
    return coverage.missing_days(read_table(spark, data_dir, "daily_counts"), target)


MISSING_DAYS_SQL = f"select day from ({DAY_COVERAGE_SQL}) where not has_data"


def processed_days(
    spark: SparkSession, data_dir: str, target: DateLike = "2024-07-16"
) -> DataFrame:
    """Return the days in the report window that have data."""
    return coverage.processed_days(read_table(spark, data_dir, "daily_counts"), target)


PROCESSED_DAYS_SQL = f"select day from ({DAY_COVERAGE_SQL}) where has_data"


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed and missing days for each weekly report."""
    return coverage.compute_window_coverage(read_table(spark, data_dir, "daily_counts"))


WINDOW_COVERAGE_SQL = f"""
    select target_date, count(*) filter (where present) as days_present,
        coalesce(string_agg(day::text, ', ' order by day desc) filter (where present), '') as processed_days,
        coalesce(string_agg(day::text, ', ' order by day desc) filter (where not present), '') as missing_days
    from (
        select *, day in (select day from daily_counts) as present
        from (
            select date as target_date, date - unnest([1, 2, 3, 4, 5, 6, 7]) as day
            from {sql.date_series("min(day) + 1", "max(day) + 7", "daily_counts")}
        )
    )
    group by target_date
"""


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the product events table to the action log schema."""
    return to_action_log(read_table(spark, data_dir, "events"))


RAW_EVENTS_SQL = """
    select 'user' || user_id || '@example.com' as email,
        case event_type when 'signup' then 'CREATE' when 'view' then 'READ' when 'click' then 'UPDATE'
            when 'purchase' then 'DELETE' else 'other:' || event_type end as action,
        ts as dt, ts::date as day
    from events where ts is not null
"""


def synthetic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the action log's emails for load tests, preserving skew and irregular actions and timestamps."""
    return pseudonymize_events(read_table(spark, data_dir, "action_log"))
