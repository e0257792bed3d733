"""Tests for the daily job using files on disk. The malformed lines are synthetic."""

import pytest

from tallyweek.jobs.daily import DailyResult, run_daily
from tallyweek.schemas import DAILY_COUNTS
from tallyweek.storage.stores import daily_store, quarantine_table
from tests.support import list_data_files, day, rows, write_files

DAY = day("2024-09-10")
NEXT_DAY = day("2024-09-11")
READ_EVENT_LINE = "a@x.test,READ,2024-09-10 08:00:00"


@pytest.fixture
def store(spark, tmp_path):
    return daily_store(spark, str(tmp_path / "daily"))


@pytest.fixture
def run(spark, tmp_path, store):
    return lambda files, date=DAY: run_daily(
        spark, write_files(tmp_path / "logs", files), store.path, date
    )


def test_reads_exact_filename_matches_recursively(run, store):
    result = run(
        {
            "2024-09-10.csv": f"{READ_EVENT_LINE}\r\n{READ_EVENT_LINE}\r\n",
            "north [1] 100%/deep/2024-09-10.csv": "a@x.test,DELETE,1970-01-01 00:00:00\n\n  \n,CREATE,",
            "2024-09-10.csv.bak": READ_EVENT_LINE,
            "2024-9-10.csv": READ_EVENT_LINE,
            "2024-09-11.csv": READ_EVENT_LINE,
        }
    )
    assert result == DailyResult([DAY], rows=2, malformed_lines=0)
    assert rows(store.read(), *DAILY_COUNTS.names) == [
        (DAY, None, 1, 0, 0, 0),
        (DAY, "a@x.test", 0, 2, 0, 1),
    ]


def test_malformed_lines_are_counted_and_quarantined_with_reason(run, store, caplog):
    malformed = {
        "a,CREATE,2024-09-10 00:00:00,extra": "too_many_fields",
        "b,READ": "too_few_fields",
        "c,READ,2024-09-31 00:00:00": "bad_time",
    }
    result = run(
        {
            "east/2024-09-10.csv": "\n".join(
                [*malformed, "b,READ", "d,READ,2024-09-10 00:00:00"]
            )
        }
    )
    assert result.malformed_lines == 4
    assert "4 malformed lines" in caplog.text
    expected_counts = [("a", 1, 0), ("b", 0, 2), ("c", 0, 1), ("d", 0, 1)]
    assert rows(store.read(), "email", "create_count", "read_count") == expected_counts
    quarantined = sorted(
        ("east", line, reason)
        for line, reason in [*malformed.items(), ("b,READ", "too_few_fields")]
    )
    assert (
        rows(quarantine_table(store).read(), "folder", "line", "reason") == quarantined
    )


def test_rerun_overwrites_only_its_own_data_and_quarantine_partitions(run, store):
    run({"2024-09-10.csv": "gone@x.test,READ"})
    run({"2024-09-11.csv": "other@x.test,READ"}, NEXT_DAY)
    next_day_files = list_data_files(f"{store.path}/day={NEXT_DAY}")

    run({"2024-09-10.csv": READ_EVENT_LINE})
    assert rows(store.read(), "day", "email") == [
        (DAY, "a@x.test"),
        (NEXT_DAY, "other@x.test"),
    ]
    assert rows(quarantine_table(store).read(), "day") == [(NEXT_DAY,)]
    assert list_data_files(f"{store.path}/day={NEXT_DAY}") == next_day_files


def test_missing_input_file_is_logged_and_writes_nothing(run, store, caplog):
    assert run({"2024-09-11.csv": READ_EVENT_LINE}) == DailyResult([], 0, 0)
    assert "No log file for 2024-09-10" in caplog.text
    assert not list_data_files(store.path)


def test_empty_file_clears_partition_for_plain_parquet_readers(spark, run, store):
    run({"2024-09-10.csv": READ_EVENT_LINE})
    assert run({"2024-09-10.csv": ""}) == DailyResult([DAY], 0, 0)
    assert spark.read.parquet(store.path).isEmpty()


def test_rejects_invalid_date(run):
    with pytest.raises(ValueError, match="2024-09-31"):
        run({"2024-09-31.csv": READ_EVENT_LINE}, "2024-09-31")


def test_missing_input_dir_raises(spark, tmp_path, store):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run_daily(spark, str(tmp_path / "nowhere"), store.path, DAY)


def test_run_leaves_no_files_in_checkpoint_dir(spark, run):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    run({"2024-09-10.csv": f"{READ_EVENT_LINE}\nb,READ"})
    assert list_data_files(checkpoint_dir) == files_before
