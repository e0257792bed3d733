"""Tests for importing and auditing files and legacy data. The malformed lines and headers are synthetic."""

from tallyweek.jobs.daily import store_counts
from tallyweek.jobs.imports import (
    import_rollup_files,
    ingest_raw_logs,
    repair_legacy_counts,
    unrepaired_totals_table,
)
from tallyweek.schemas import DAILY_COUNTS, ROLLUP_FILE_HEADER
from tallyweek.sources.files import find_dated_files
from tallyweek.storage.stores import (
    daily_store,
    event_store,
    quarantine_table,
    refused_files,
)
from tests.support import at, day, frame, rows, write_files

FIRST = day("2024-06-01")
SECOND = day("2024-06-02")


def test_ingest_flags_malformed_lines_and_is_idempotent(spark, tmp_path):
    files = {
        "a/2024-06-01.csv": ' Ann ,"READ",2024-05-30 23:59:59\nbob,READ,yesterday',
        "b/2024-06-02.csv": ",,",
        "b/2024-06-31.csv": "lost,READ,",
    }
    logs = write_files(tmp_path / "logs", files)
    events = event_store(spark, str(tmp_path / "events"))
    for _ in range(2):
        result = ingest_raw_logs(spark, logs, events.path)
        assert (result.days, result.rows, result.bad_lines) == ([FIRST, SECOND], 3, 1)
        assert result.misnamed_files == ["b/2024-06-31.csv"]
    assert rows(events.read()) == [
        ("a", FIRST, " Ann ", '"READ"', at("2024-05-30 23:59:59"), False, None),
        ("a", FIRST, "bob", "READ", None, True, "bob,READ,yesterday"),
        ("b", SECOND, None, None, None, False, None),
    ]
    assert rows(quarantine_table(events).read(), "line") == [("bob,READ,yesterday",)]


def test_import_rejects_swapped_headers_and_keeps_existing_partition(spark, tmp_path):
    daily = daily_store(spark, str(tmp_path / "daily"))
    store_counts(
        frame(
            spark,
            DAILY_COUNTS,
            [(date, "stored", 1, 1, 1, 1) for date in (FIRST, SECOND)],
        ),
        daily,
    )
    swapped_header = "email,read_count,create_count,update_count,delete_count"
    files = {
        "2024-06-01.csv": f"{ROLLUP_FILE_HEADER}\nann,1,2,3,4\nann,1,0,0,0\nann,1.5,0,0,0",
        "2024-06-02.csv": f"{swapped_header}\nann,1,2,3,4",
    }
    result = import_rollup_files(
        spark, write_files(tmp_path / "rollups", files), daily.path
    )
    assert (result.days, result.bad_lines, result.refused_files) == ([FIRST], 1, 1)
    assert rows(daily.read(), *DAILY_COUNTS.names) == [
        (FIRST, "ann", 2, 2, 3, 4),
        (SECOND, "stored", 1, 1, 1, 1),
    ]
    assert rows(refused_files(daily).read(), "day", "header") == [
        (SECOND, swapped_header)
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, tiny_splits):
    numbers = range(1, 700)
    names = ["2024-06-01.csv", "notes 1+1.txt"]
    logs = write_files(
        tmp_path, {f"über/{name}": "\n".join(map(str, numbers)) for name in names}
    )
    expected = [
        ("über", name, number, str(number)) for name in names for number in numbers
    ]
    assert rows(find_dated_files(spark, logs).numbered_lines()) == expected


def test_repairs_only_days_with_unambiguous_layout(spark, tmp_path):
    legacy = frame(
        spark,
        DAILY_COUNTS,
        [(FIRST, "a", 1, 4, 2, 0), (FIRST, "b", 0, 0, 0, 3), (SECOND, "a", 1, 2, 3, 0)],
    )
    daily = daily_store(spark, str(tmp_path / "daily"))
    result = repair_legacy_counts(legacy, daily.path)
    assert (result.repaired_days, result.unrepairable_days) == ([FIRST], [SECOND])
    assert rows(daily.read(), *DAILY_COUNTS.names) == [
        (FIRST, "a", 1, 2, 0, 4),
        (FIRST, "b", 0, 0, 3, 0),
    ]
    assert rows(unrepaired_totals_table(daily).read()) == [(SECOND, "a", 6)]


def test_ingest_reads_hidden_directories_and_reports_misnamed_files(spark, tmp_path):
    ingested = [
        ".us/deep/2024-06-01.csv",
        "_eu/2024-06-01.csv",
        "day=2024-06-01/part-00000-1.c000.txt",
    ]
    misnamed = [
        "a/_2024-06-01.csv",
        "a/part-00000-1.c000.txt",
        "day=2024-06-01/part-0.bak",
    ]
    ignored = [
        "_SUCCESS",
        "_side/2024-06-01.csv",
        "_temporary/0/day=2024-06-01/part-00000-1.c000.txt",
    ]
    logs = write_files(
        tmp_path / "logs",
        {name: f"{name},READ," for name in ingested + misnamed + ignored},
    )
    events = event_store(spark, str(tmp_path / "events"))
    assert ingest_raw_logs(spark, logs, events.path).misnamed_files == misnamed
    assert rows(events.read(), "email") == [(name,) for name in ingested]
