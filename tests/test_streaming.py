"""Streaming jobs: restart safety over split deliveries, and equality with batch results."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from panelcast.streaming import weekly
from panelcast.streaming import weekly_sql as Q
from tests.oracle import assert_matches, rows_of


def deliveries(src: str, table: str, parts: int):
    """The feed cut into ``parts`` consecutive slices, in row order."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    return [t.slice(i * step, step) for i in range(parts)]


def deliver(folder: str, table: str, slices, first: int) -> None:
    for i, s in enumerate(slices, start=first):
        pq.write_table(s, os.path.join(folder, f"{table}_{i:03d}.parquet"))


def test_weekly_totals_match_batch(spark, sf001):
    assert_matches(weekly.stream_weekly_totals(spark, sf001), Q.WEEKLY_TOTALS_SQL, sf001)


def test_market_counts_match_batch(spark, sf001):
    assert_matches(weekly.stream_market_counts(spark, sf001), Q.MARKET_COUNTS_SQL, sf001)


def test_restart_counts_every_row_once(spark, sf001):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    parts = deliveries(sf001, "artist_mstreams_week", 4)
    deliver(folder, "artist_mstreams_week", parts[:2], 0)
    out = tempfile.mkdtemp(prefix="stream-out-")
    stream = weekly.weekly_totals(weekly.read_feed_stream(spark, folder, "artist_mstreams_week",
                                                         max_files_per_trigger=1))
    sink = weekly.KeyedTable(f"{out}/table", ["artist_id", "week"])
    weekly.run_to_end(stream, sink, f"{out}/checkpoint")
    deliver(folder, "artist_mstreams_week", parts[2:], 2)  # arrive after the first stop
    weekly.run_to_end(stream, sink, f"{out}/checkpoint", restarts=1)
    assert_matches(sink.current(spark), Q.WEEKLY_TOTALS_SQL, sf001)
    stored = sink.current(spark)
    assert stored.count() == stored.select("artist_id", "week").distinct().count()
    assert 0 < len(sink.versions(spark)) <= 3


def test_small_batch_rewrites_its_weeks_only(spark, tmp_path):
    sink = weekly.KeyedTable(f"{tmp_path}/table", ["artist_id", "week"], letters=8)
    schema = "artist_id long, week string, plays long"
    sink.write_batch(spark.createDataFrame([(a, f"2024-W{w}", a) for a in range(5) for w in range(10, 40)], schema), 0)
    for batch in (1, 2, 2, 3):  # batch 2 is replayed
        sink.write_batch(spark.createDataFrame([(1, "2024-W12", 100 + batch), (9, "2024-W12", batch)], schema), batch)
    assert {p: b for p, b in sink.parts(spark, 3).items() if b} == {"2024-W12": 3}
    rows = {(r.artist_id, r.week): r.plays for r in sink.current(spark).collect()}
    assert len(rows) == sink.current(spark).count() == 151
    assert rows[1, "2024-W12"] == 103 and rows[9, "2024-W12"] == 3 and rows[1, "2024-W13"] == 1
    assert not (tmp_path / "table/rows/batch=1/_part=2024-W12").exists()


def test_feed_stored_as_a_folder(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/artist_mstreams_week.parquet").repartition(5).write.parquet(f"{tmp_path}/artist_mstreams_week.parquet")
    assert_matches(weekly.stream_weekly_totals(spark, str(tmp_path)), Q.WEEKLY_TOTALS_SQL, sf001)


def test_upsert_keeps_last_arrival(spark, sf001):
    got = weekly.upsert_weekly_streams(spark, sf001)
    # Brute force: the last row in file order per (artist, platform, week).
    pdf = pd.read_parquet(os.path.join(sf001, "artist_mstreams_week.parquet"))
    pdf = pdf.dropna(subset=["artist_id", "platform_id", "week_start_date"])
    want = pdf.groupby(["artist_id", "platform_id", "week_start_date"], sort=False).tail(1)
    cols = ["artist_id", "platform_id", "week_start_date", "number_of_streams"]
    g = rows_of(tuple(r[c] for c in cols) for r in got.select(*cols).collect())
    w = rows_of(
        tuple(None if pd.isna(v) else (v.date() if isinstance(v, pd.Timestamp) else v) for v in r)
        for r in want[cols].itertuples(index=False)
    )
    assert g == w
