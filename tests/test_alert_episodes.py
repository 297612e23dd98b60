"""Where one alert episode ends and the next begins. Made-up actions."""

from __future__ import annotations

import datetime as dt

from eventide.plans.actions import alert_episodes


def test_an_episode_ends_just_above_the_quiet_time(spark, tmp_path):
    start, hour, tick = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc), dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    times = [start, start + hour, start + 2 * hour + tick]
    rows = [(i, "7", "10.0.0.1", None, "click", t, t) for i, t in enumerate(times)]
    schema = "action_id BIGINT, userid STRING, ip STRING, phone STRING, action STRING, ts TIMESTAMP, received_at TIMESTAMP"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/user_actions.parquet")
    assert sorted(r["alerts"] for r in alert_episodes(spark, str(tmp_path), threshold=1).collect()) == [1, 2]
