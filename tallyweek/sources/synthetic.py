"""Synthetic and pseudonymized action logs for load tests and demos.

Each generated value is derived from a hash of the seed and the event's number or email, so the output is
deterministic regardless of partitioning or task retries.
"""

from string import ascii_letters

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    explode,
    get,
    least,
    left,
    lit,
    pmod,
    sequence,
    sha2,
    timestamp_add,
    when,
    xxhash64,
)

from tallyweek.functions.counts import action_from_rank
from tallyweek.functions.dates import DateLike, parse_date
from tallyweek.functions.times import DAY
from tallyweek.schemas import ACTIONS

# Reserved domains, so that no generated address can belong to a real person.
PROVIDERS = ("example.com", "example.net", "example.org")
SHORTEST_NAME, LONGEST_NAME = 5, 14

_EVENTS_PER_CHUNK = 50_000
_PSEUDONYM_DIGITS = 24


def generate_synthetic_log(
    spark: SparkSession,
    first_day: DateLike,
    days: int,
    emails: int,
    events_per_day: int,
    seed: int = 0,
) -> DataFrame:
    """Generate an action log with a fixed number of events per day, sampling emails uniformly from a shared pool."""
    if days < 0 or events_per_day < 0 or emails < 1:
        raise ValueError(
            "days and events_per_day must not be negative, and emails must be positive"
        )
    daily_volumes = spark.range(days).select(
        date_add(lit(parse_date(first_day)), col("id").cast("int")).alias("day"),
        lit(emails).alias("emails"),
        lit(events_per_day).cast("long").alias("events"),
    )
    return _generate_events(daily_volumes, seed)


def pseudonymize_events(events: DataFrame, seed: int = 0) -> DataFrame:
    """Replace each email with a deterministic pseudonym, preserving ``action``, ``dt`` and ``day``.

    Null and empty emails are unchanged. This is not anonymization: anyone with the seed can verify a guessed email.
    """
    digest = sha2(concat(lit(f"{seed}/"), "email"), 256)
    provider = get(lit(list(PROVIDERS)), pmod(F.hash(digest), lit(len(PROVIDERS))))
    pseudonym = concat(left(digest, lit(_PSEUDONYM_DIGITS)), lit("@"), provider)
    return events.select(
        when(col("email") == "", "").otherwise(pseudonym).alias("email"),
        "action",
        "dt",
        "day",
    )


def _generate_events(daily_volumes: DataFrame, seed: int) -> DataFrame:
    """Explode ``day, emails, events`` into chunks and then events, to distribute large days across the cluster."""

    def hash_bucket(
        label: str, keys: tuple[str, ...], num_buckets: Column | int
    ) -> Column:
        salt = xxhash64(lit(f"{label}/{seed}"))
        return pmod(xxhash64(salt, *keys), lit(num_buckets))

    event_key, user_key = ("day", "number"), ("user",)
    letters = (
        get(
            lit(list(ascii_letters)),
            hash_bucket(f"letter {index}", user_key, len(ascii_letters)).cast("int"),
        )
        for index in range(LONGEST_NAME)
    )
    name_length = (
        hash_bucket("length", user_key, LONGEST_NAME - SHORTEST_NAME + 1).cast("int")
        + SHORTEST_NAME
    )
    provider = get(
        lit(list(PROVIDERS)),
        hash_bucket("provider", user_key, len(PROVIDERS)).cast("int"),
    )
    chunk_end = least(col("first") + _EVENTS_PER_CHUNK, "events") - 1
    num_partitions = int(
        daily_volumes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        daily_volumes.filter(col("events") > 0)
        .withColumn(
            "first",
            explode(sequence(lit(0), col("events") - 1, lit(_EVENTS_PER_CHUNK))),
        )
        .repartition(num_partitions, "day", "first")
        .withColumn("number", explode(sequence("first", chunk_end)))
        .withColumn("user", hash_bucket("user", event_key, col("emails")))
        .select(
            concat(left(concat(*letters), name_length), lit("@"), provider).alias(
                "email"
            ),
            action_from_rank(hash_bucket("action", event_key, len(ACTIONS))).alias(
                "action"
            ),
            timestamp_add(
                "SECOND",
                hash_bucket("second", event_key, DAY),
                col("day").cast("timestamp_ntz"),
            ).alias("dt"),
            "day",
        )
    )
