"""Counted actions and explicit schemas for all tables. Schemas are never inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The known actions and their corresponding count and delta columns.
ACTIONS = ("CREATE", "READ", "UPDATE", "DELETE")
COUNT_COLUMNS = ("create_count", "read_count", "update_count", "delete_count")
DELTA_COLUMNS = ("create_delta", "read_delta", "update_delta", "delete_delta")

# The header of a daily or weekly rollup file.
ROLLUP_FILE_COLUMNS = ("email", *COUNT_COLUMNS)
ROLLUP_FILE_HEADER = ",".join(ROLLUP_FILE_COLUMNS)

_TEXT = StringType()
_LONG = LongType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _required_fields(**types: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in types.items()
    ]


def _nullable_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_DAY = _required_fields(day=_DATE)
_TARGET = _required_fields(target_date=_DATE)
_BUCKET = _required_fields(bucket=IntegerType())
_EMAIL = _nullable_fields(email=_TEXT)
_EVENT = _nullable_fields(email=_TEXT, action=_TEXT, dt=_TIME)
_COUNTS = _required_fields(**dict.fromkeys(COUNT_COLUMNS, _LONG))

# Inputs.
RAW_LOG_FILE = StructType(_EVENT)
ACTION_LOG = StructType(_EVENT + _DAY)
RESENT_LOG = StructType(_required_fields(delivery_id=_LONG) + _EVENT)
DELIVERIES = StructType(
    _required_fields(delivery_id=_LONG, day=_DATE, received_at=_TIME)
)
DAILY_COUNTS = StructType(_DAY + _EMAIL + _COUNTS)
FILE_LINES = StructType(
    _required_fields(folder=_TEXT, file_name=_TEXT, line_no=_LONG, line=_TEXT)
)
LISTED_FILES = StructType(
    _required_fields(folder=_TEXT, file_name=_TEXT) + _nullable_fields(day=_DATE)
)
JOB_RUNS = StructType(
    _required_fields(run_id=_LONG, job=_TEXT)
    + _nullable_fields(date_arg=_TEXT)
    + _required_fields(started_at=_TIME)
    + _nullable_fields(outcome=_TEXT)
)
PRODUCT_EVENTS = StructType(
    _required_fields(event_id=_LONG)
    + _nullable_fields(ts=_TIME, user_id=_LONG, event_type=_TEXT)
)

# Stores.
DAILY_STORE = StructType(
    _DAY + _EMAIL + _COUNTS + _nullable_fields(origin=_TEXT, delivery_id=_LONG)
)
WEEKLY_STORE = StructType(_TARGET + _EMAIL + _COUNTS)
ROLLING_STORE = StructType(
    _TARGET + _EMAIL + _required_fields(active_days=_LONG) + _COUNTS
)
HISTORY_STORE = StructType(
    _DAY
    + _EMAIL
    + _required_fields(first_version=_LONG)
    + _nullable_fields(valid_from=_TIME, valid_to=_TIME)
    + _COUNTS
)
EVENT_STORE = StructType(
    _required_fields(folder=_TEXT)
    + _DAY
    + _EVENT
    + _required_fields(malformed=BooleanType())
    + _nullable_fields(malformed_line=_TEXT)
)
LIFETIME_STORE = StructType(
    _EMAIL
    + _required_fields(first_day=_DATE, last_day=_DATE, active_days=_LONG)
    + _COUNTS
    + _BUCKET
)
LATEST_ACTION_STORE = StructType(
    _required_fields(email=_TEXT, last_dt=_TIME, last_action=_TEXT, event_count=_LONG)
    + _BUCKET
)
SESSION_STORE = StructType(
    _required_fields(
        email=_TEXT,
        session_start=_TIME,
        session_end=_TIME,
        event_count=_LONG,
        end_day=_DATE,
    )
)
HOURLY_STORE = StructType(
    _required_fields(hour_start=_TIME, action=_TEXT, n=_LONG, month=_DATE)
)
CLOSED_DAY_STORE = StructType(_required_fields(event_day=_DATE) + _EMAIL + _COUNTS)
SKETCH_STORE = StructType(_DAY + _required_fields(sketch=BinaryType()))
SEGMENT_CENTRES = StructType(
    _required_fields(segment=_LONG)
    + _required_fields(
        **{f"{action.lower()}_share": DoubleType() for action in ACTIONS}
    )
)

# Side outputs and exports.
QUARANTINED_LINES = StructType(
    _required_fields(folder=_TEXT)
    + _DAY
    + _nullable_fields(line_no=_LONG)
    + _required_fields(reason=_TEXT, field_count=_LONG, line=_TEXT)
)
REJECTED_FILES = StructType(
    _required_fields(folder=_TEXT, file_name=_TEXT)
    + _DAY
    + _required_fields(header=_TEXT)
)
UNREPAIRED_TOTALS = StructType(_DAY + _EMAIL + _required_fields(total=_LONG))
ERASURE_RECEIPT = StructType(
    _required_fields(store=_TEXT) + _DAY + _required_fields(erased_rows=_LONG)
)
EXPORTED_LINES = StructType(_DAY + _required_fields(line=_TEXT))

# Job progress and streaming state.
COMPLETED_DATES = StructType(_required_fields(date=_DATE))
SEEN_EVENTS = StructType(
    _EMAIL
    + _required_fields(action=_TEXT, dt=_TIME, event_day=_DATE, first_batch=_LONG)
)
FEED_CLOCK = StructType(_DAY + _required_fields(batch_id=_LONG))


def with_batch_id(schema: StructType) -> StructType:
    """Return the schema with a ``batch_id`` field added, for tables that a stream appends to."""
    return StructType(schema.fields + _required_fields(batch_id=_LONG))
