"""Active users, retention and streaks."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.operators import engagement
from tallyweek.plans import sql
from tallyweek.sources.tables import read_table

_WEEKS = sql.date_series(
    "date_trunc('week', min(day))::date", "max(day)", "daily_counts", step=7
)

_ACTIVE_WEEKS = """(
    select *, min(week) over (partition by email) as first_week
    from (select distinct email, date_trunc('week', day)::date as week from daily_counts where email is not null)
)"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users over the trailing 1, 7 and 28 days for each target date."""
    return engagement.count_active_users(read_table(spark, data_dir, "daily_counts"))


ACTIVE_USERS_SQL = f"""
    select *, users_1d / nullif(users_28d, 0) as stickiness from (
        select date as target_date, count(distinct email) filter (where day >= date - 1) as users_1d,
            count(distinct email) filter (where day >= date - 7) as users_7d, count(distinct email) as users_28d
        from {sql.date_series("min(day) + 1", "max(day) + 1", "daily_counts")}
        left join daily_counts on day between date - 28 and date - 1
        group by date
    )
"""


def weekly_user_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed users per calendar week."""
    return engagement.compute_weekly_user_flow(
        read_table(spark, data_dir, "daily_counts")
    )


WEEKLY_USER_FLOW_SQL = f"""
    select date as week_start, count(*) filter (where here) as active_users,
        count(*) filter (where first_week = date) as new_users,
        count(*) filter (where here and before) as retained_users,
        count(*) filter (where here and not before and first_week < date) as returned_users,
        count(*) filter (where before and not here) as lapsed_users
    from (
        select date, email, first_week, bool_or(week = date) as here, bool_or(week < date) as before
        from {_WEEKS} left join {_ACTIVE_WEEKS} on week between date - 7 and date
        group by date, email, first_week
    )
    group by date
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates, with users grouped into cohorts by first active week."""
    return engagement.compute_cohort_retention(
        read_table(spark, data_dir, "daily_counts")
    )


COHORT_RETENTION_SQL = f"""
    select *, active_users / cohort_size as retention from (
        select first_week as cohort_week, (date - first_week) // 7 as weeks_since,
            count(distinct email) as cohort_size, count(*) filter (where week = date) as active_users
        from {_ACTIVE_WEEKS} join {_WEEKS} on date >= first_week
        group by first_week, date
    )
"""


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's longest and current streak of active days."""
    return engagement.find_activity_streaks(read_table(spark, data_dir, "daily_counts"))


ACTIVITY_STREAKS_SQL = """
    with numbered as (select distinct email, day, dense_rank() over (order by day) as number from daily_counts),
    runs as (
        select email, count(*) as length, min(day) as first_day, max(day) as last_day
        from (select *, number - row_number() over (partition by email order by day) as run from numbered)
        where email is not null group by email, run
    )
    select email, count(*) as streaks, max(length) as longest_days,
        first(first_day order by length desc, first_day) as longest_start,
        first(last_day order by length desc, first_day) as longest_end,
        max(if(last_day = (select max(day) from daily_counts), length, 0)) as current_days
    from runs group by email
"""
