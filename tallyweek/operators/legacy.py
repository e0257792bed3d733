"""Repair of daily rollups from a legacy writer that mislabelled its columns.

The writer ordered the actions alphabetically (CREATE, DELETE, READ, UPDATE) under the standard column names,
and moved any action with no events that day to the end. For such days the column order cannot be recovered.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyweek.functions.counts import total_count
from tallyweek.operators.rollups import consolidate
from tallyweek.schemas import COUNT_COLUMNS

# Maps each correct column name to the column in which the legacy writer stored that count.
LEGACY_COLUMN_MAPPING = {
    "create_count": "create_count",
    "read_count": "update_count",
    "update_count": "delete_count",
    "delete_count": "read_count",
}


def flag_repairable_days(legacy_rollups: DataFrame) -> DataFrame:
    """Return ``day, repairable``. A day is repairable if each of the four count columns has a positive value."""
    has_all_actions = reduce(and_, (F.max(column) > 0 for column in COUNT_COLUMNS))
    return legacy_rollups.groupBy("day").agg(has_all_actions.alias("repairable"))


def remap_legacy_columns(legacy_rollups: DataFrame) -> DataFrame:
    """Map the daily counts of repairable days to their correct column names."""
    return consolidate(legacy_rollups).select(
        "day",
        "email",
        *(
            col(legacy_name).alias(correct_name)
            for correct_name, legacy_name in LEGACY_COLUMN_MAPPING.items()
        )
    )


def compute_unrepairable_totals(legacy_rollups: DataFrame) -> DataFrame:
    """Return ``day, email, total``. Only the total is reliable for unrepairable days."""
    return legacy_rollups.groupBy("day", "email").agg(
        F.sum(total_count()).alias("total")
    )
