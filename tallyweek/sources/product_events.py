"""Adapter from a product event table to the action log schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, to_date, when

# Default mapping from event types to known actions.
EVENT_TYPE_ACTIONS = {
    "signup": "CREATE",
    "view": "READ",
    "click": "UPDATE",
    "purchase": "DELETE",
}


def to_action_log(
    events: DataFrame,
    action_mapping: Mapping[str, str] = EVENT_TYPE_ACTIONS,
    domain: str = "example.com",
) -> DataFrame:
    """Map ``user_id, event_type, ts`` to ``email, action, dt, day``.

    Events without a time belong to no day and are left out. An unmapped type becomes the action
    ``other:<type>``: it stays visible to audits, yet a type that happens to be spelt like a listed
    action is not counted as one.
    """
    event_type_col = col("event_type")
    action_cases = (
        when(event_type_col == event_type, action)
        for event_type, action in action_mapping.items()
    )
    return events.filter(col("ts").isNotNull()).select(
        concat(lit("user"), col("user_id").cast("string"), lit(f"@{domain}")).alias(
            "email"
        ),
        coalesce(*action_cases, concat(lit("other:"), event_type_col)).alias("action"),
        col("ts").alias("dt"),
        to_date("ts").alias("day"),
    )
