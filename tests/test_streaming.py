"""Streaming jobs over landing files written by the test (made-up log lines)."""

import datetime as dt

from ledgerlens.streaming import jobs

SCHEMA = "request_id long, requested_at timestamp_ntz, filtro string"


def land(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_dedupe_with_watermark_drops_copies(spark, tmp_path):
    t0 = dt.datetime(2025, 1, 1, 10, 0)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, landing, [(1, t0, "a"), (2, t0, None), (1, t0, "a")])
    land(spark, landing, [(2, t0, None), (3, t0 + dt.timedelta(hours=5), "b")])
    q = jobs.dedupe_search_requests(spark, landing, out, ck, {"availableNow": True}, 1, watermark="3 days")
    q.awaitTermination()
    got = sorted(r["request_id"] for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3]


def test_hourly_counts_and_late_lines(spark, tmp_path):
    t0 = dt.datetime(2025, 1, 10, 10, 15)
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "hours"), str(tmp_path / "ck")
    land(spark, landing, [(1, t0, "saúde"), (2, t0, "  "), (3, t0 + dt.timedelta(minutes=30), "Saúde")])
    # Two days late: inside the watermark delay, so it still counts.
    land(spark, landing, [(4, t0 + dt.timedelta(days=2), "x"), (5, t0, "saúde"), (1, t0, "saúde")])
    q = jobs.search_hourly(spark, landing, table, ck, {"availableNow": True}, 1)
    q.awaitTermination()
    got = {r["hour_start"]: (r["requests"], r["blank"], r["terms"]) for r in jobs.current_hours(spark, table).collect()}
    assert got == {
        dt.datetime(2025, 1, 10, 10, 0): (4, 1, 2),
        dt.datetime(2025, 1, 12, 10, 0): (1, 0, 1),
    }
