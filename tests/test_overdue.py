"""Records that were not scored in time: late, missing and early scorings, restarts and forgetting."""

from __future__ import annotations

import datetime as dt

import pytest

from revsense.sources.tables import SCHEMAS
from revsense.sources.topic import Topic
from revsense.streaming import overdue, runner
from tests.oracle import assert_matches_oracle

START = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_matches_oracle(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_oracle(overdue.overdue_messages_job(spark, tables_dir), tables_dir, "overdue_messages")


def test_reports_while_running_and_after_a_restart(spark, tmp_path):
    topic, log, paths = Topic(path=f"{tmp_path}/topic"), f"{tmp_path}/log", overdue.OverduePaths(f"{tmp_path}/watch")

    def send(offset: int, hours: float) -> None:
        row = [(0, offset, START + dt.timedelta(hours=hours), "{}")]
        spark.createDataFrame(row, SCHEMAS["review_messages"]).write.mode("append").parquet(topic.path)

    def score(offset: int, hours: float | None) -> None:
        at = None if hours is None else START + dt.timedelta(hours=hours)
        spark.createDataFrame([(offset, 0, offset, at)], SCHEMAS["scoring_log"]).write.mode("append").parquet(log)

    def reported() -> list[int]:
        query = overdue.watch(spark, topic, log, paths)
        runner.run_to_end(query)
        progress = [p for p in query.recentProgress if p["stateOperators"]]
        held.append(progress[-1]["stateOperators"][0]["numRowsTotal"] if progress else None)
        return sorted(r.msg_offset for r in overdue.read_overdue(spark, paths).collect())

    held: list[int | None] = []
    send(0, 0)                        # never scored
    send(1, 0)
    score(1, 0.1)                     # in time
    send(2, 0)
    score(2, 5)                       # late
    send(3, 0)
    score(3, None)                    # proves nothing
    send(4, 0)
    score(4, -0.001)                  # by a clock that is slow
    assert reported() == []
    # Ten days later the first ones are settled, although the streams go on.
    send(5, 240)
    score(5, 240.01)
    send(6, 240)
    assert reported() == [0, 2, 3]
    assert held[-1] is not None and held[-1] <= 8   # the settled ones are forgotten
    # A record that was sent three days before its neighbours, and a stop in between.
    send(7, 240 - 72)
    assert reported() == [0, 2, 3]
    overdue.close(spark, topic, log, paths)
    assert reported() == [0, 2, 3, 6, 7]
