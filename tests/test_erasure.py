"""Tests for account erasure. All email addresses are synthetic."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyweek.jobs.daily import run_daily, store_counts
from tallyweek.jobs.erasure import Erased, erase_accounts
from tallyweek.operators import engagement
from tallyweek.plans.stores import account_erasure_job
from tallyweek.schemas import DAILY_COUNTS
from tallyweek.storage.stores import daily_store
from tallyweek.storage.tables import PartitionedTable
from tallyweek.storage.upserts import upsert
from tests.support import list_data_files, day, fail_on_calls, frame, rows, write_files

FIRST = day("2024-09-01")
SECOND = day("2024-09-02")
THIRD = day("2024-09-03")
RETAINED_ROWS = [
    (FIRST, None),
    (FIRST, "ann@x.test\t"),
    (FIRST, "b@sub.firm.test"),
    (THIRD, "c@x.test"),
    (THIRD, "c@x.test"),
]
ERASED_ROWS = [(FIRST, " ANN@x.test "), (FIRST, "b@Firm.test"), (SECOND, "ann@x.test")]


def counts(spark, keys):
    return frame(spark, DAILY_COUNTS, [(*key, 1, 0, 0, 0) for key in keys])


def run_erasure(store) -> list[Erased]:
    return erase_accounts({"daily": store}, ["Ann@x.test"], ["firm.test"])


@pytest.fixture
def store(spark, tmp_path):
    daily = daily_store(spark, str(tmp_path / "daily"))
    daily.replace(counts(spark, RETAINED_ROWS + ERASED_ROWS))
    return daily


def test_erasure_rewrites_only_matching_partitions_and_is_idempotent(store):
    unaffected_files = list_data_files(f"{store.path}/day={THIRD}")
    assert run_erasure(store) == [
        Erased("daily", FIRST, 2),
        Erased("daily", SECOND, 1),
        Erased("daily", THIRD, 0),
    ]
    assert rows(store.read(), "day", "email") == RETAINED_ROWS
    assert list_data_files(f"{store.path}/day={THIRD}") == unaffected_files

    files_before = list_data_files(store.path)
    assert run_erasure(store) == [Erased("daily", FIRST, 0), Erased("daily", THIRD, 0)]
    assert list_data_files(store.path) == files_before


def test_rerun_recovers_partition_lost_during_rewrite(store, monkeypatch):
    fail_on_calls(monkeypatch, PartitionedTable, "replace", 2)
    with pytest.raises(InterruptedError):
        run_erasure(store)
    store.empty([FIRST])
    run_erasure(store)
    assert rows(store.read(), "day", "email") == RETAINED_ROWS


def test_erasure_removes_email_from_side_tables(spark, tmp_path):
    store = daily_store(spark, str(tmp_path / "daily"))
    store_counts(counts(spark, [(FIRST, "other"), (SECOND, "other")]), store)
    upsert(store, counts(spark, [(FIRST, "ann@x.test")]), 0, max_pending_share=0)
    upsert(store, counts(spark, [(SECOND, "ann@x.test")]), 1, max_pending_share=100)
    run_daily(
        spark,
        write_files(tmp_path / "logs", {"2024-09-03.csv": "ann@x.test,READ"}),
        store.path,
        THIRD,
    )

    def find_files_with_email() -> list[Path]:
        return [
            path
            for path in list_data_files(store.path)
            if "ann@" in str(pq.ParquetFile(path).read().to_pylist())
        ]

    assert len(find_files_with_email()) == 5
    run_erasure(store)
    assert find_files_with_email() == []
    assert rows(store.read(), "day", "email") == [(FIRST, "other"), (SECOND, "other")]


def test_staging_copy_uses_zstd_and_store_uses_snappy(store, monkeypatch):
    def get_codecs(directory: str) -> set[str]:
        return {
            pq.read_metadata(path).row_group(0).column(0).compression
            for path in list_data_files(directory)
        }

    fail_on_calls(monkeypatch, PartitionedTable, "replace", 2)
    with pytest.raises(InterruptedError):
        run_erasure(store)
    assert get_codecs(f"{store.path}/_side/erasure/staying") == {"ZSTD"}
    run_erasure(store)
    assert get_codecs(f"{store.path}/day={FIRST}") == {"SNAPPY"}


def test_erasure_summary_does_not_shuffle_by_email_and_day(spark, awkward_dir, capsys):
    account_erasure_job(spark, awkward_dir).explain()
    shuffle_keys = re.findall(r"hashpartitioning\(([^)]*)", capsys.readouterr().out)
    assert shuffle_keys and not [
        keys for keys in shuffle_keys if "email#" in keys and "day#" in keys
    ]


def test_distinct_email_count_per_day_is_exact(spark):
    days = [
        day("1970-01-01") + timedelta(offset)
        for offset in (-65, -64, -1, 0, 63, 64, 20_000)
    ]
    keys = [(date, email) for date in days for email in ("a", "a", "A", "", None)] + [
        (FIRST, None),
        (SECOND, "a"),
    ]
    expected = sorted([(date, 3) for date in days] + [(SECOND, 1)])
    assert (
        rows(engagement.count_distinct_emails_per_day(counts(spark, keys))) == expected
    )
