"""User behaviour queries over event sequences."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.operators import lockstep, sequences, sessions
from tallyweek.plans import sql
from tallyweek.sources.tables import read_table

_TIMESTAMPED_EVENTS = (
    "(select * from action_log where email is not null and dt is not null)"
)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after a gap of more than 30 minutes."""
    return sessions.sessionize_events(read_table(spark, data_dir, "action_log"))


USER_SESSIONS_SQL = f"""
    select email, min(dt) as session_start, max(dt) as session_end, count(*) as event_count, {sql.COUNT_AGGS}
    from (
        select *, sum(if(pause > 1800000000, 1, 0)) over (partition by email order by dt) as session
        from (select *, epoch_us(dt) - lag(epoch_us(dt)) over (partition by email order by dt) as pause from {_TIMESTAMPED_EVENTS})
    )
    group by email, session
"""


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean time gap of transitions between a user's consecutive actions."""
    return sequences.action_transitions(read_table(spark, data_dir, "action_log"))


ACTION_TRANSITIONS_SQL = f"""
    select from_action, to_action, count(*) as pairs,
        count(*) / sum(count(*)) over (partition by from_action) as share, avg(gap / 1e6) as mean_gap_seconds
    from (
        select lag(action) over history as from_action, action as to_action,
            epoch_us(dt) - lag(epoch_us(dt)) over history as gap
        from {_TIMESTAMPED_EVENTS} where action in {sql.KNOWN_ACTIONS}
        window history as (partition by email order by dt, {sql.ACTION_ORDER})
    )
    where from_action is not null group by from_action, to_action
"""


def crud_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stage each user reached in the ordered create, read, update, delete funnel."""
    return sequences.crud_funnel(read_table(spark, data_dir, "action_log"))


CRUD_FUNNEL_SQL = f"""
    with created as (select email as who, min(dt) as created_at from {_TIMESTAMPED_EVENTS} where action = 'CREATE' group by email),
    seen as (
        select *, (select min(dt) from action_log where email = who and action = 'READ' and dt > created_at) as read_at
        from created
    ), updated as (
        select *,
            (select min(dt) from action_log where email = who and action = 'UPDATE' and dt > read_at) as updated_at
        from seen
    ), deleted as (
        select *, (select min(dt) from action_log where email = who and action = 'DELETE' and dt > updated_at)
            as deleted_at
        from updated
    )
    select who as email, list_count([created_at, read_at, updated_at, deleted_at]) as stage,
        created_at, read_at, updated_at, deleted_at
    from deleted
"""


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts, distinct users and the peak minute for each clock hour."""
    return sequences.compute_hourly_load(read_table(spark, data_dir, "action_log"))


HOURLY_LOAD_SQL = """
    select * from (
        select date_trunc('hour', dt) as hour_start, count(*) as event_count,
            count(*) filter (where action in ('CREATE', 'UPDATE', 'DELETE')) as write_count,
            count(distinct email) as emails
        from action_log group by hour_start
    ) join (
        select date_trunc('hour', dt) as hour_start, date_trunc('minute', dt) as peak_minute, count(*) as peak_count
        from action_log group by hour_start, peak_minute
        qualify row_number() over (partition by hour_start order by peak_count desc, peak_minute) = 1
    ) using (hour_start)
"""


def delete_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users with at least 20 deletes in a 10-minute sliding window."""
    return sequences.detect_delete_bursts(read_table(spark, data_dir, "action_log"))


DELETE_BURSTS_SQL = f"""
    select email, min(dt) as first_alert_at, max(deletes) as peak_deletes,
        first(dt order by deletes desc, dt) as peak_at
    from (
        select email, dt, count(*) over (
            partition by email order by epoch_us(dt) range between 599999999 preceding and current row
        ) as deletes
        from {_TIMESTAMPED_EVENTS} where action = 'DELETE'
    )
    where deletes >= 20 group by email
"""


def lockstep_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts whose deletes repeatedly occur in the same second."""
    return lockstep.lockstep_groups(read_table(spark, data_dir, "action_log"))


LOCKSTEP_GROUPS_SQL = f"""
    with recursive moments as (
        select *, count(*) over (partition by email) as size
        from (select distinct email, date_trunc('second', dt) as moment from {_TIMESTAMPED_EVENTS} where action = 'DELETE')
    ), linked as (
        select a.email, b.email as other from moments a join moments b on a.moment = b.moment and a.email <> b.email
        group by a.email, b.email, a.size, b.size having count(*) >= 5 and 2 * count(*) >= greatest(a.size, b.size)
    ), reached as (
        select email, other from linked
        union
        select reached.email, linked.other from reached join linked on reached.other = linked.email
    )
    select * from (select email, min(other) as group_email, count(*) as group_size from reached group by email)
    join (select email, count(*) as links from linked group by email) using (email)
"""
