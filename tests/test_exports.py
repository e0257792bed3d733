"""Tests for exporting events and reports to CSV and reading them back."""

import csv

import pytest
from pyspark.sql import DataFrameWriter

from tallyweek.jobs.daily import run_daily
from tallyweek.jobs.exports import (
    export_raw_log,
    export_report,
    raw_log_table,
    quarantined_events_table,
)
from tallyweek.operators.rollups import consolidate, build_weekly_rollup
from tallyweek.schemas import (
    ACTION_LOG,
    DAILY_COUNTS,
    ROLLUP_FILE_COLUMNS,
    ROLLUP_FILE_HEADER,
)
from tallyweek.sources.tables import read_table
from tallyweek.storage.csv_files import daily_csv_store
from tallyweek.storage.stores import daily_store
from tests.support import (
    at,
    list_data_files,
    day,
    make_events_requiring_concurrent_writers,
    frame,
    rows,
    setting,
    write_files,
)

DAY = day("2024-09-10")
NEXT_DAY = day("2024-09-11")


def test_multi_partition_report_exports_as_single_sorted_csv(
    spark, tmp_path, awkward_dir
):
    report = build_weekly_rollup(read_table(spark, awkward_dir, "daily_counts"), DAY)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        lines = rows(export_report(report, str(tmp_path), DAY))

    assert [
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    ] == ["2024-09-10.csv"]
    assert (tmp_path / "2024-09-10.csv").read_bytes().decode() == "".join(
        f"{line}\n" for _, line in lines
    )
    assert [line_number for line_number, _ in lines] == list(range(1, len(lines) + 1))
    with open(tmp_path / "2024-09-10.csv", newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert tuple(header) == ROLLUP_FILE_COLUMNS
    assert [(email, *map(int, counts)) for email, *counts in records] == rows(
        report.filter("email is not null")
    )


def test_export_writes_parts_in_parallel_then_concatenates_them(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.text
    task_counts = []

    def spy_write(writer, path, **options):
        original_write(writer, path, **options)
        task_counts.append(
            len({part.name.split("-")[1] for part in list_data_files(path)})
        )

    monkeypatch.setattr(DataFrameWriter, "text", spy_write)
    # Synthetic emails containing a byte order mark and CRLF, which a line-based reader would alter.
    emails = [f"\ufeff{number:06}\r\né" for number in range(200_000)]
    report = frame(
        spark, DAILY_COUNTS, [(DAY, email, 1, 2, 3, 4) for email in reversed(emails)]
    )
    output_dir = tmp_path / "a [b]"
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        export_report(report, str(output_dir), DAY)

    assert task_counts[0] > 1 and task_counts[1:] == [1]
    expected = f"{ROLLUP_FILE_HEADER}\n" + "".join(
        f'"{email}",1,2,3,4\n' for email in emails
    )
    assert (output_dir / "2024-09-10.csv").read_bytes() == expected.encode()


def test_export_overwrites_existing_file_for_same_date(spark, tmp_path):
    for email in ("first", "second"):
        export_report(
            frame(spark, DAILY_COUNTS, [(DAY, email, 1, 2, 3, 4)]), str(tmp_path), DAY
        )
    assert (
        tmp_path / "2024-09-10.csv"
    ).read_text() == f"{ROLLUP_FILE_HEADER}\nsecond,1,2,3,4\n"


def test_empty_report_writes_no_file(spark, tmp_path):
    assert export_report(
        frame(spark, DAILY_COUNTS, [(DAY, None, 1, 2, 3, 4)]), str(tmp_path), DAY
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_empty_report_clears_stale_counts_from_previous_export(spark, tmp_path, caplog):
    for email in ("first", None):
        export_report(
            frame(spark, DAILY_COUNTS, [(DAY, email, 1, 2, 3, 4)]), str(tmp_path), DAY
        )
    assert (tmp_path / "2024-09-10.csv").read_text() == f"{ROLLUP_FILE_HEADER}\n"
    assert "empty now" in caplog.text


def test_daily_job_reads_exported_log(spark, tmp_path):
    events = [
        ('"ann"', "READ", at("2024-09-09 08:00:00.75"), DAY),
        (None, "CREATE", None, DAY),
        ("b", "READ", None, NEXT_DAY),
    ]
    export_dir = str(tmp_path / "export")
    daily = daily_store(spark, str(tmp_path / "daily"))
    export_raw_log(frame(spark, ACTION_LOG, events), export_dir)
    assert run_daily(spark, export_dir, daily.path, DAY).malformed_lines == 0
    assert rows(daily.read(), *DAILY_COUNTS.names) == [
        (DAY, None, 1, 0, 0, 0),
        (DAY, '"ann"', 0, 1, 0, 0),
    ]


@pytest.mark.parametrize("lossless", [False, True])
def test_export_starts_writing_before_input_is_exhausted(spark, tmp_path, lossless):
    log_table = raw_log_table(spark, str(tmp_path))
    result = export_raw_log(
        make_events_requiring_concurrent_writers(spark, log_table.path),
        log_table.path,
        lossless=lossless,
    )
    assert (result.days, result.lines, result.set_aside) == ([DAY, NEXT_DAY], 40_000, 0)
    assert (
        rows(log_table.read())
        == [(DAY, "ann,READ,")] * 20_000 + [(NEXT_DAY, "bob,READ,")] * 20_000
    )


def test_export_quarantines_unserializable_events_and_overwrites_both_outputs_by_day(
    spark, tmp_path
):
    log_table = raw_log_table(spark, str(tmp_path))
    export_raw_log(
        frame(
            spark,
            ACTION_LOG,
            [("a", "READ", None, DAY), ("a,b", "READ", None, NEXT_DAY)],
        ),
        log_table.path,
    )
    invalid_event = ("a", "RE\nAD", None, DAY)
    result = export_raw_log(
        frame(spark, ACTION_LOG, [invalid_event, ("b", "", None, NEXT_DAY)]),
        log_table.path,
    )
    assert (result.days, result.lines, result.set_aside) == ([DAY, NEXT_DAY], 1, 1)
    assert rows(log_table.read()) == [(NEXT_DAY, "b,,")]
    assert rows(quarantined_events_table(log_table).read()) == [invalid_event]


def test_daily_counts_round_trip_through_csv_store(spark, tmp_path, awkward_dir):
    counts = consolidate(read_table(spark, awkward_dir, "daily_counts"))
    store = daily_csv_store(spark, str(tmp_path))
    store.replace(counts)
    assert rows(store.read()) == rows(counts)


def test_csv_store_rejects_swapped_header_columns(spark, tmp_path):
    swapped_csv = "email,read_count,create_count,update_count,delete_count\na,1,2,3,4\n"
    store = daily_csv_store(
        spark, write_files(tmp_path, {"day=2024-09-10/part-0.csv": swapped_csv})
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        store.read().collect()
