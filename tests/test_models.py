"""Tests that the models beat their baselines on held-out data and handle sparse or empty input."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyweek.models import anomalies, next_week, segments
from tallyweek.plans import estimates, sql
from tallyweek.schemas import DAILY_COUNTS
from tallyweek.sources.tables import read_table
from tallyweek.storage.workspace import materialize
from tests.support import day, frame, rows, setting, sql_rows

CUTOFF = "2024-09-03"

RECENT_USERS_SQL = f"""
    select email, count(*) filter (where day between '2024-09-03' and '2024-09-09') = 0 as lapsed,
        count(*) filter (where day between '2024-08-27' and '2024-09-02') > 0 as active_last_week,
        sum(if(day between '2024-08-27' and '2024-09-02', {sql.TOTAL}, 0))::bigint as previous_total,
        sum(if(day between '2024-09-03' and '2024-09-09', {sql.TOTAL}, 0))::bigint as actual_total
    from daily_counts where email is not null group by email
    having count(*) filter (where day between '2024-08-06' and '2024-09-02') > 0
"""


@pytest.fixture
def daily(spark, sample_dir):
    return read_table(spark, sample_dir, "daily_counts")


def columns(records: list[tuple]) -> list[np.ndarray]:
    return [np.array(column) for column in zip(*records)]


def compute_group_means(
    points: np.ndarray, labels: np.ndarray
) -> dict[int, np.ndarray]:
    return {label: points[labels == label].mean(axis=0) for label in np.unique(labels)}


def spread(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - mean) ** 2).sum()
        for label, mean in compute_group_means(points, labels).items()
    )


def test_lapse_model_beats_heuristic_baseline(daily, sample_dir):
    backtest = next_week.predict_lapses(daily, CUTOFF)
    _, lapsed, active_last_week, _, _ = columns(sql_rows(sample_dir, RECENT_USERS_SQL))
    _, labels, probability = columns(rows(backtest.predictions))
    assert np.array_equal(labels, lapsed)
    assert backtest.model_error == pytest.approx(np.mean((probability - lapsed) ** 2))
    assert backtest.baseline_error == pytest.approx(
        np.mean((np.where(active_last_week, 0.25, 0.75) - lapsed) ** 2)
    )
    assert backtest.model_error < backtest.baseline_error


def test_forecast_beats_naive_baseline_by_ten_percent(daily):
    backtest = next_week.forecast_totals(daily, CUTOFF)
    previous, actual, forecast = map(np.log1p, columns(rows(backtest.predictions))[1:])
    assert backtest.model_error == pytest.approx(np.mean((forecast - actual) ** 2))
    assert backtest.baseline_error == pytest.approx(np.mean((previous - actual) ** 2))
    assert backtest.model_error <= 0.9 * backtest.baseline_error


@pytest.mark.parametrize("days", [4, 7, 9, 14])
def test_both_models_beat_baselines_with_short_history(daily, days):
    short_history = daily.filter(col("day") >= day(CUTOFF) - timedelta(days))
    lapses = next_week.predict_lapses(short_history, CUTOFF)
    totals = next_week.forecast_totals(short_history, CUTOFF)
    assert (lapses.history_days, lapses.examples > 0) == (days, days > 7)
    assert lapses.model_error < lapses.baseline_error
    assert totals.model_error <= 0.9 * totals.baseline_error


@pytest.mark.parametrize("model", [next_week.predict_lapses, next_week.forecast_totals])
def test_future_data_does_not_leak_into_predictions(daily, model):
    with_future, without_future = (
        [row[-1] for row in rows(model(df, CUTOFF).predictions)]
        for df in (daily, daily.filter(col("day") < CUTOFF))
    )
    assert with_future == pytest.approx(without_future)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_recent_user_has_valid_prediction(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users = sql_rows(data_dir, RECENT_USERS_SQL)
    lapses = rows(estimates.lapse_prediction(spark, data_dir))
    forecasts = rows(estimates.next_week_forecast(spark, data_dir))
    assert [row[:2] for row in lapses] == [user[:2] for user in users]
    assert [row[:3] for row in forecasts] == [(user[0], *user[3:]) for user in users]
    assert all(0 <= row[-1] <= 1 for row in lapses)
    assert all(0 <= row[-1] < np.inf for row in forecasts)


def test_segments_converge_with_inertia_no_worse_than_dominant_action_baseline(
    spark, data_dir
):
    statement = f"""
        select email, {", ".join(f"sum({count}) / sum({sql.TOTAL})" for count in sql.COUNT_COLUMN_LIST.split(", "))}
        from daily_counts where email is not null group by email having sum({sql.TOTAL}) >= 20
    """
    result = rows(estimates.usage_segments(spark, data_dir))
    assert sorted(row[:5] for row in result) == sql_rows(data_dir, statement)
    if result:
        _, *shares, labels = columns(result)
        points = np.column_stack(shares)
        centroids = compute_group_means(points, labels)
        nearest = [
            min(centroids, key=lambda label: ((point - centroids[label]) ** 2).sum())
            for point in points
        ]
        assert set(centroids) <= {0, 1, 2, 3}
        assert np.mean(nearest == labels) >= 0.99
        assert spread(points, labels) <= spread(points, points.argmax(axis=1)) + 1e-9


def test_saved_centroids_assign_segments_to_new_users(spark, tmp_path):
    readers, writers = (0, 50, 0, 0), (50, 0, 0, 0)
    counts = [
        (day(CUTOFF), f"user{user_id}", *profile)
        for user_id, profile in enumerate([readers, writers] * 3)
    ]
    mix = materialize(segments.action_mix(frame(spark, DAILY_COUNTS, counts)), "mix")
    centroids = segments.fit_centres(mix)
    segments.save_centres(spark, centroids, str(tmp_path / "centres"))
    assert segments.load_centres(spark, str(tmp_path / "centres")) == centroids

    new_user_mix = segments.action_mix(
        frame(spark, DAILY_COUNTS, [(day(CUTOFF), "later", 2, 40, 1, 0)])
    )
    segment_by_email = dict(
        rows(
            segments.assign_segments(mix.union(new_user_mix), centroids),
            "email",
            "segment",
        )
    )
    assert (
        segment_by_email["later"]
        == segment_by_email["user0"]
        != segment_by_email["user1"]
    )


def test_detects_injected_volume_mix_and_weekday_anomalies(spark):
    rng, monday = random.Random(3), day("2024-06-03")
    counts = {
        (monday + timedelta(offset), f"user{user}"): [
            level * share + rng.randrange(level) for share in (2, 12, 4, 1)
        ]
        for user, level in enumerate([2, 3, 5, 400] * 5)
        for offset in range(84)
        if offset % 7 < 5
    }
    spike = (day("2024-07-02"), "user0")
    bulk_delete = (day("2024-07-03"), "user1")
    sunday = (day("2024-07-07"), "user2")
    counts[spike] = [30 * count for count in counts[day("2024-07-01"), "user0"]]
    counts[bulk_delete] = [3, 10, 3, 48]
    counts[sunday] = counts[day("2024-07-05"), "user2"]

    scored = anomalies.score_user_days(
        frame(spark, DAILY_COUNTS, [(*key, *values) for key, values in counts.items()])
    )
    top_ranked = rows(
        anomalies.rank_anomalous_days(scored), "place", "day", "email", "reason"
    )[: len(counts) // 10]
    assert {row[1:] for row in top_ranked[:2]} == {
        (*spike, "volume"),
        (*bulk_delete, "mix"),
    }
    # Normal activity on a Sunday scores lower than those two anomalies, but it is the only weekday anomaly.
    assert [row[1:3] for row in top_ranked if row[3] == "weekday"] == [sunday]


def test_every_user_day_is_ranked_by_finite_score(spark, data_dir):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        ranked = rows(
            estimates.unusual_user_days(spark, data_dir),
            "place",
            "score",
            "day",
            "email",
        )
    expected = sql_rows(
        data_dir, "select distinct day, email from daily_counts where email is not null"
    )
    assert sorted(row[2:] for row in ranked) == expected
    assert [row[0] for row in ranked] == list(range(1, len(expected) + 1))
    scores = [row[1] for row in ranked]
    assert scores == sorted(scores, reverse=True)
    assert np.isfinite(scores).all()


def test_raises_when_segments_do_not_converge(monkeypatch):
    monkeypatch.setattr(
        segments, "_regroup", lambda mix, centres, previous: (centres, 1.0, 0.5)
    )
    with pytest.raises(ArithmeticError, match="do not settle"):
        segments._refine_centres(None, [[0.25] * 4])
