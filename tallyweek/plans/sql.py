"""Shared SQL fragments for the DuckDB reference queries that tests compare Spark results against.

The reference queries favour readability over scalability and share no logic with the Spark code.
"""

COUNT_COLUMN_LIST = "create_count, read_count, update_count, delete_count"

TOTAL = "(create_count + read_count + update_count + delete_count)"

KNOWN_ACTIONS = "('CREATE', 'READ', 'UPDATE', 'DELETE')"

ACTION_ORDER = "list_position(['CREATE', 'READ', 'UPDATE', 'DELETE'], action)"

COUNT_AGGS = """
    count(*) filter (where action = 'CREATE') as create_count,
    count(*) filter (where action = 'READ') as read_count,
    count(*) filter (where action = 'UPDATE') as update_count,
    count(*) filter (where action = 'DELETE') as delete_count
"""

SUM_AGGS = """
    sum(create_count)::bigint as create_count, sum(read_count)::bigint as read_count,
    sum(update_count)::bigint as update_count, sum(delete_count)::bigint as delete_count
"""

LATEST_DELIVERIES = """(
    select day, delivery_id from deliveries
    qualify row_number() over (partition by day order by received_at desc, delivery_id desc) = 1
)"""

# Daily counts in long format: day, email, action, n.
COUNTS_BY_ACTION = f"""(
    select day, email, unnest(['CREATE', 'READ', 'UPDATE', 'DELETE']) as action, unnest([{COUNT_COLUMN_LIST}]) as n
    from daily_counts
)"""

UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
LOWER = "'abcdefghijklmnopqrstuvwxyz'"


def explode_target_dates(table: str) -> str:
    """Build a subquery that repeats each row for the seven target dates whose windows include it."""
    return (
        f"(select *, day + unnest([1, 2, 3, 4, 5, 6, 7]) as target_date from {table})"
    )


def change_summary(old_query: str, new_query: str, date_col: str) -> str:
    """Build a query summarizing per-date changes between two rollups, each with one row per date and email."""
    count_cols = COUNT_COLUMN_LIST.split(", ")
    old_counts, new_counts = (
        f"[{', '.join(f'{alias}.{name}' for name in count_cols)}]"
        for alias in ("old", "new")
    )
    delta_exprs = (
        f"sum(coalesce(new.{name}, 0) - coalesce(old.{name}, 0))::bigint as {name.replace('count', 'delta')}"
        for name in count_cols
    )
    return f"""
        select coalesce(old.{date_col}, new.{date_col}) as {date_col},
            count(*) filter (where old.{date_col} is null) as added_emails,
            count(*) filter (where new.{date_col} is null) as removed_emails,
            count(*) filter (where old.{date_col} = new.{date_col} and {old_counts} <> {new_counts}) as changed_emails,
            count(*) filter (where old.{date_col} = new.{date_col} and {old_counts} = {new_counts}) as unchanged_emails,
            {", ".join(delta_exprs)}
        from ({old_query}) old full join ({new_query}) new
            on old.{date_col} = new.{date_col} and old.email is not distinct from new.email
        group by 1
    """


def date_series(start_expr: str, end_expr: str, table: str, step: int = 1) -> str:
    """Build a subquery with a ``date`` every ``step`` days between two aggregate expressions over the table."""
    bounds_query = f"select {start_expr} as low, {end_expr} as high from {table}"
    return f"(select low + unnest(generate_series(0, high - low, {step}))::int as date from ({bounds_query}))"


def try_parse_date(expr: str) -> str:
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') and {expr} not like '0000%'"
    return f"case when {format_check} then try_cast({expr} as date) end"


def file_day() -> str:
    return (
        f"case when file_name[11:] = '.csv' then {try_parse_date('file_name[:10]')} end"
    )


def dated_lines(table: str) -> str:
    return f"(select * from (select *, {file_day()} as day from {table}) where day is not null)"


# Events parsed from log_lines, with a reason code for each malformed line.
LOG_EVENTS = f"""(
    select *, case
        when field_count < 3 then 'too_few_fields'
        when field_count > 3 then 'too_many_fields'
        when fields[3] <> '' and dt is null then 'bad_time' end as reason
    from (
        select *, nullif(fields[1], '') as email, nullif(fields[2], '') as action, len(fields) as field_count,
            case when {try_parse_date("fields[3][:10]")} is not null
                and regexp_full_match(fields[3][11:], ' ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            then try_cast(fields[3] as timestamp) end as dt
        from (select *, string_split(line, ',') as fields from {dated_lines("log_lines")})
        where replace(line, ' ', '') <> ''
    )
)"""
