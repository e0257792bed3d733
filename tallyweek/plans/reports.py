"""Reports built from the stored daily counts."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.functions.dates import DateLike
from tallyweek.operators import baselines, reports
from tallyweek.plans import sql
from tallyweek.sources.tables import read_table


def trailing_window_totals(
    spark: SparkSession, data_dir: str, target: DateLike = "2024-09-10"
) -> DataFrame:
    """Compute per-email totals over the trailing 1, 7 and 28 days for the target date."""
    return reports.compute_trailing_window_totals(
        read_table(spark, data_dir, "daily_counts"), target
    )


TRAILING_WINDOW_TOTALS_SQL = f"""
    select window_days::bigint as window_days, email, count(distinct day) as active_days, {sql.SUM_AGGS}
    from (select *, unnest([1, 7, 28]) as window_days from daily_counts)
    where date '2024-09-10' - day between 1 and window_days group by window_days, email
"""


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each email's counts by calendar week and month."""
    return reports.build_calendar_rollup(read_table(spark, data_dir, "daily_counts"))


CALENDAR_ROLLUP_SQL = f"""
    select grain, date_trunc(grain, day)::date as period_start, email, count(distinct day) as active_days, {sql.SUM_AGGS}
    from (select *, unnest(['week', 'month']) as grain from daily_counts) group by grain, period_start, email
"""


def week_over_week_change(
    spark: SparkSession, data_dir: str, target: DateLike = "2024-09-03"
) -> DataFrame:
    """Compare each email's weekly activity with the previous week."""
    return reports.compute_week_over_week_change(
        read_table(spark, data_dir, "daily_counts"), target
    )


WEEK_OVER_WEEK_CHANGE_SQL = f"""
    select *, this_total - previous_total as delta, (this_total - previous_total) / nullif(previous_total, 0) as growth
    from (
        select email,
            case when min(day) >= '2024-08-27' then 'this_only' when max(day) < '2024-08-27' then 'previous_only'
                else 'both' end as presence,
            sum(if(day >= '2024-08-27', {sql.TOTAL}, 0))::bigint as this_total,
            sum(if(day < '2024-08-27', {sql.TOTAL}, 0))::bigint as previous_total
        from daily_counts where day between '2024-08-20' and '2024-09-02' group by email
    )
"""


def weekly_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most active users per action in each weekly report."""
    return reports.rank_top_users(read_table(spark, data_dir, "daily_counts"))


WEEKLY_TOP_USERS_SQL = f"""
    select target_date, action, row_number() over (partition by target_date, action order by n desc, email) as place,
        email, n
    from (
        select target_date, action, email, sum(n)::bigint as n from {sql.explode_target_dates(sql.COUNTS_BY_ACTION)}
        where email is not null group by target_date, action, email
    )
    where n > 0 qualify place <= 10
"""


def provider_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions and users by email provider and day, with subtotals and a grand total."""
    return reports.compute_provider_totals(read_table(spark, data_dir, "daily_counts"))


PROVIDER_TOTALS_SQL = f"""
    select ['day_provider', 'day', 'provider', 'all'][grouping(day, provider) + 1] as grain, day, provider,
        count(distinct email) as emails, {sql.SUM_AGGS}
    from (
        select *, nullif(translate(trim(regexp_extract(email, '@([^@]*)$', 1), ' '), {sql.UPPER}, {sql.LOWER}), '')
            as provider
        from daily_counts
    )
    group by cube (day, provider) having count(*) > 0
"""


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a user's count for an action far exceeds their trailing 7-day baseline."""
    return reports.detect_daily_spikes(read_table(spark, data_dir, "daily_counts"))


DAILY_SPIKES_SQL = f"""
    with counted as (select day, email, action, sum(n)::bigint as n from {sql.COUNTS_BY_ACTION} group by all)
    select *, week_sum / days_present as baseline from (
        select *,
            (
                select coalesce(sum(n), 0)::bigint from counted past
                where past.email = today.email and past.action = today.action and today.day - past.day between 1 and 7
            ) as week_sum,
            (select count(distinct day) from counted past where today.day - past.day between 1 and 7) as days_present
        from counted today where n >= 20 and email is not null
    )
    where n * days_present > 5 * week_sum
"""


def trimmed_daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily baseline of per-user activity, excluding outliers such as service accounts."""
    return baselines.trimmed_daily_baseline(read_table(spark, data_dir, "daily_counts"))


# In integer arithmetic, x > mean + 3 * stddev is equivalent to n*x - s > 0 and (n*x - s)^2 > 9 * (n*q - s^2).
TRIMMED_DAILY_BASELINE_SQL = f"""
    with recursive passes as (
        select day, 0 as pass, sum({sql.TOTAL}) as x from daily_counts where email is not null group by day, email
        union all
        select day, pass + 1, x from (
            select *, n * x - s > 0 and (n * x - s) * (n * x - s) > 9 * (n * q - s * s) as outlier
            from (
                select *, count(*) over whole as n, sum(x) over whole as s, sum(x * x) over whole as q
                from passes window whole as (partition by day)
            )
        )
        qualify bool_or(outlier) over (partition by day) and not outlier
    )
    select day, emails, count(*) as kept, pass::bigint as rounds, avg(x) as mean_total,
        stddev_pop(x) as stddev_total, max(x)::bigint as max_total
    from (
        select *, count(*) filter (where pass = 0) over whole as emails from passes
        window whole as (partition by day) qualify pass = max(pass) over whole
    )
    group by day, emails, pass
"""
