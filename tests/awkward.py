"""Generators for small tables of edge-case rows. All emails and corrupt text are synthetic.

Low cardinality makes ties, duplicates and boundary cases frequent.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from tallyweek.schemas import ACTIONS, ROLLUP_FILE_HEADER
from tallyweek.sources.tables import TABLES
from tests.support import at, day, write_parquet

PLAIN_EMAILS = [f"user{number}@plain.test" for number in range(14)]
ONE_LINE_EMAILS = [
    *PLAIN_EMAILS,
    *[
        "",
        " ",
        "NA",
        "#hash@x.test",
        "USER1@Plain.Test",
        " user1@plain.test ",
        "no-at",
        "@x.test",
        "a@",
        "a@b@C.test",
    ],
    *[
        "\u00e9@x.test",
        "e\u0301@x.test",
        "\u00c9@\u00d6.test",
        "\uff5e@x.test",
        "\U0001f600@x.test",
    ],
    *["\ttab@x.test", "nbsp@x.test\u00a0"],
    *[
        'say "hi"@x.test',
        '"quoted"',
        "comma,jr@x.test",
        "back\\slash@x.test",
        "long" * 600 + "@x.test",
    ],
]
ALL_EMAILS = [
    *ONE_LINE_EMAILS,
    None,
    "line\nbreak@x.test",
    "return\r@x.test",
    "ends@x.test\n",
]
ONE_LINE_ACTIONS = [
    *ACTIONS * 5,
    "",
    "LOGIN",
    "read",
    " READ",
    "DELETE ",
    "UPDAT\u0415",
]
ALL_ACTIONS = [*ONE_LINE_ACTIONS, None, "READ,READ", "READ\n"]

# Gaps between events, at and around the burst and session thresholds.
EVENT_GAPS_SECONDS = [
    0,
    0,
    0.5,
    1,
    599,
    599.5,
    600,
    601,
    1799,
    1800,
    1800.000001,
    1801,
    3600,
    21_600,
]
# A daylight-saving gap and overlap in the test session's time zone, and times around the Unix epoch.
EDGE_CASE_TIMESTAMPS = [
    *map(
        at,
        [
            "2024-03-10 01:59:59",
            "2024-03-10 02:15:00",
            "2024-03-10 03:10:00",
            "2024-11-03 01:30:00",
        ],
    ),
    *map(at, ["1970-01-01 00:00:00", "1969-12-31 23:59:59.500000"]),
    None,
]
INVALID_TIMESTAMPS = [
    *[
        "n/a",
        "2024-09-31 10:00:00",
        "2024-09-20 24:00:00",
        "2024-09-20 10:00:60",
        "2023-02-29 10:00:00",
    ],
    *[
        "2024-09-20T10:00:00",
        "2024-09-20 10:00",
        "2024-09-20 10:00:00 ",
        "2024-09-20 10:00:00.5",
        "2024-9-20 10:00:00",
    ],
    *[
        "0000-01-01 00:00:00",
        "\uff12024-09-20 10:00:00",
        "2024-09-20 10:00:00\u2028",
        "2024-09-20 10:00:00Z",
        " ",
    ],
]
FOLDERS = ["north", "_hidden", "with space/and=slash%20", "\u00fcber", ""]
INVALID_FILE_NAMES = [
    "2024-09-20.csv.bak",
    "2024-9-20.csv",
    "2024-09-31.csv",
    "2024-09-20.CSV",
    " 2024-09-20.csv",
    "a/b",
    "",
]
HEADERS = [
    *[ROLLUP_FILE_HEADER] * 6,
    "read_count,create_count,update_count,delete_count,email",
    "email,create_count,extra,extra,read_count,update_count,delete_count",
    "email,create_count,read_count,read_count,update_count,delete_count",
    "email,create_count,read_count,update_count",
    ROLLUP_FILE_HEADER.upper(),
    ROLLUP_FILE_HEADER + ",",
    "user1@plain.test,1,2,3,4",
    "",
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    deliveries = _make_deliveries()
    log_days = _date_range("2024-09-10", 16, without=["2024-09-17"])
    stored_days = _date_range("2024-07-13", 3) + _date_range(
        "2024-08-18", 24, without=["2024-09-07"]
    )
    tables = {
        "action_log": _make_action_log(rng, log_days),
        "deliveries": deliveries,
        "daily_counts": _make_daily_counts(rng, stored_days, 1_100),
        "legacy_counts": _make_legacy_counts(rng),
        "log_lines": _make_log_lines(rng),
        "rollup_lines": _make_rollup_lines(rng),
        "job_runs": _make_job_runs(rng, deliveries),
        "events": _make_product_events(rng),
    }
    tables["resent_log"] = _make_resent_log(rng, tables["action_log"], deliveries)
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(output_dir / f"{name}.parquet", TABLES[name], rows)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in TABLES.items():
        write_parquet(output_dir / f"{name}.parquet", schema, [])
    return str(output_dir)


def _date_range(start: str, num_days: int, without: list[str] = ()) -> list[date]:
    return [
        current
        for offset in range(num_days)
        if str(current := day(start) + timedelta(offset)) not in without
    ]


def _make_action_log(rng: random.Random, days: list[date]) -> list[tuple]:
    events = []
    for _ in range(450):
        email = rng.choice(ALL_EMAILS)
        file_day = rng.choice(days)
        current_ts = datetime.combine(
            file_day, time(rng.choice([0, 5, 11, 23]), rng.choice([0, 30, 59]))
        )
        current_ts -= timedelta(rng.choice([0] * 8 + [-1, 1, 2, 3, 20]))
        for _ in range(rng.randint(1, 8)):
            current_ts += timedelta(seconds=rng.choice(EVENT_GAPS_SECONDS))
            event_ts = (
                rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.05 else current_ts
            )
            events.append((email, rng.choice(ALL_ACTIONS), event_ts, file_day))
    for user_index, (num_deletes, gap_seconds) in enumerate(
        [(19, 1), (20, 0), (21, 30), (40, 31), (25, 32), (90, 7.5)]
    ):
        start = at("2024-09-12 23:55:00")
        timestamps = [
            start + timedelta(seconds=gap_seconds * n) for n in range(num_deletes)
        ]
        events += [
            (f"burst{user_index}@x.test", "DELETE", event_ts, days[2])
            for event_ts in timestamps
        ]
    for user_index in range(12):
        timestamps = [
            at("2024-09-13 08:00:00") + timedelta(hours=n)
            for n in range(user_index * 4, user_index * 4 + 9)
        ]
        timestamps = [
            event_ts + timedelta(seconds=rng.random()) for event_ts in timestamps
        ]
        events += [
            (f"script{user_index}@x.test", "DELETE", event_ts, days[3])
            for event_ts in timestamps
        ]
    duplicates = rng.choices(events, k=200)
    return (
        events
        + duplicates[:120]
        + [(*event[:3], rng.choice(days)) for event in duplicates[120:]]
    )


def _make_deliveries() -> list[tuple]:
    deliveries = [
        (7, "2024-09-12", "2024-09-14 10:00:00"),
        (3, "2024-09-12", "2024-09-15 10:00:00"),
        (5, "2024-09-12", "2024-09-15 10:00:00"),
        (1, "2024-09-12", "2024-09-16 10:00:00"),
        (-2, "2024-09-17", "2024-09-19 10:00:00"),
        (10, "2024-09-20", "2024-09-21 10:00:00"),
        (11, "2024-09-20", "2024-09-22 10:00:00"),
        (0, "2024-09-25", "2024-09-26 10:00:00"),
        (20, "2024-10-20", "2024-10-21 10:00:00"),
    ]
    return [
        (delivery_id, day(file_day), at(received_at))
        for delivery_id, file_day, received_at in deliveries
    ]


def _make_resent_log(
    rng: random.Random, action_log: list[tuple], deliveries: list[tuple]
) -> list[tuple]:
    """Generate resent events. Deliveries whose ID is a multiple of ten are empty, and delivery 99 is unregistered."""
    resent = [(99, *event[:3]) for event in action_log[:20]]
    for delivery_id, file_day, _ in deliveries:
        if delivery_id % 10:
            resent += [
                (delivery_id, *event[:3])
                for event in action_log
                if event[3] == file_day and rng.random() < 0.93
            ]
            resent += [
                (delivery_id, *event[:3]) for event in rng.choices(action_log, k=6)
            ]
    return resent


def _make_daily_counts(
    rng: random.Random, days: list[date], num_rows: int
) -> list[tuple]:
    count_values = [0] * 30 + [1, 2, 3, 4] * 10 + [19, 20, 21, 100, 2_000]
    rare_emails = [f"rare{number}@Seldom.test" for number in range(60)]
    counts = [
        (
            rng.choice(days),
            rng.choice(rng.choice([ALL_EMAILS] * 5 + [rare_emails])),
            *rng.choices(count_values, k=4),
        )
        for _ in range(num_rows)
    ]
    outliers = [
        (days[-3], "service@x.test", 1, 3 * 10**12, 0, 5),
        (day("2024-07-01"), None, 0, 0, 0, 0),
    ]
    return counts + counts[:40] + outliers


def _make_legacy_counts(rng: random.Random) -> list[tuple]:
    counts = [
        row
        for row in _make_daily_counts(rng, _date_range("2024-05-20", 4), 150)
        if row[1] is not None
    ]
    return [(*row[:5], 0) if row[0] == day("2024-05-22") else row for row in counts]


def _make_log_line(rng: random.Random, file_day: str) -> str:
    email = rng.choice([*ONE_LINE_EMAILS, "\ufeffmark@x.test"])
    action = rng.choice(ONE_LINE_ACTIONS)
    base_line = (
        f"{email},{action},{file_day} {rng.randrange(24):02}:{rng.randrange(60):02}:59"
    )
    edge_cases = [
        *[
            "",
            "   ",
            "\t",
            ",",
            ",,",
            ",,,",
            "email,action,dt",
            email,
            f"{email},{action}",
            f"{email},{action},",
        ],
        *[
            base_line + ",",
            base_line + base_line,
            base_line.replace(",", ";"),
            f"{email},{action},2024-03-10 02:30:00",
        ],
        *[
            f"{email},{action},2024-02-29 00:00:00",
            *(f"{email},{action},{ts}" for ts in INVALID_TIMESTAMPS),
        ],
    ]
    return base_line if rng.random() < 0.6 else rng.choice(edge_cases)


def _make_log_lines(rng: random.Random) -> list[tuple]:
    files = {
        ("north", "2024-09-23.csv"): [""],
        ("_hidden", "2024-09-20.csv"): ["", "  "],
        ("idle", "notes.txt"): ["x"],
    }
    for folder in FOLDERS:
        names = [
            "2024-09-10.csv",
            "2024-09-20.csv",
            *rng.sample([f"2024-09-1{n}.csv" for n in (1, 2, 4, 9)], 2),
        ]
        for name in names + rng.sample(INVALID_FILE_NAMES, 3):
            files.setdefault(
                (folder, name), [_make_log_line(rng, "2024-09-20") for _ in range(40)]
            )
    return _add_line_numbers(files)


def _make_rollup_lines(rng: random.Random) -> list[tuple]:
    count_values = ["0", "1", "2", "007", "999999999999"] * 20
    count_values += ["", "-1", "+1", "1.0", " 1", "NaN", "1" * 13, "9" * 25, "\u0663"]

    def make_line(header: str) -> str:
        fields = (
            rng.choice(ONE_LINE_EMAILS if name == "email" else count_values)
            for name in header.split(",")
        )
        base_line = ",".join(fields)
        return rng.choice(
            [base_line] * 12
            + ["", " ", header, base_line + ",1", base_line.rpartition(",")[0]]
        )

    files = {
        ("north", "2024-06-04.csv"): [""],
        ("north", "2024-06-06.csv"): [ROLLUP_FILE_HEADER],
    }
    for folder in FOLDERS:
        for name in [
            *(f"2024-06-{n:02}.csv" for n in (2, 3, 4, 6, 8, 9, 10)),
            "2024-06-09_temp.csv",
        ]:
            header = rng.choice(HEADERS)
            files.setdefault(
                (folder, name), [header, *(make_line(header) for _ in range(25))]
            )
    return _add_line_numbers(files)


def _add_line_numbers(files: dict[tuple[str, str], list[str]]) -> list[tuple]:
    """Flatten the files into numbered lines. Line numbers have gaps and do not always start at 1."""
    return [
        (folder, name, len(folder) % 3 + 1 + 2 * index, line)
        for (folder, name), lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_job_runs(rng: random.Random, deliveries: list[tuple]) -> list[tuple]:
    valid_dates = [str(run_date) for run_date in _date_range("2024-09-08", 22)]
    invalid_dates = [None, "", "2024-09-14 ", "2024-09-15\n", "2024-9-16", "2024-09-31"]
    invalid_dates += ["20240918", "2024-09-19T00", "0000-01-01"]
    timestamps = [
        received_at + timedelta(seconds=offset)
        for *_, received_at in deliveries
        for offset in (-1, 0, 1)
    ]
    return [
        (
            run_id,
            rng.choice(["daily", "weekly"] * 5 + ["Weekly", "daily ", ""]),
            rng.choice(valid_dates * 2 + invalid_dates),
            rng.choice(timestamps),
            rng.choice(["success", "success", "failed", "Success", None]),
        )
        for run_id in range(120)
    ]


def _make_product_events(rng: random.Random) -> list[tuple]:
    timestamps = [
        at("2024-01-06 23:59:59.999999") + timedelta(hours=12 * n, microseconds=n % 3)
        for n in range(50)
    ]
    event_types = ["signup", "view", "click", "purchase"] * 3 + [
        "error",
        "View",
        "view ",
        "CREATE",
        "read",
        "",
        None,
    ]
    return [
        (
            index // 2,
            rng.choice([*timestamps, None]),
            rng.choice([*range(-1, 12), None]),
            rng.choice(event_types),
        )
        for index in range(500)
    ]
