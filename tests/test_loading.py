"""Loading and alignment jobs against their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.plans import loading as L
from panelcast.plans import loading_sql as Q
from tests.oracle import assert_matches

CASES = [
    (L.load_stream_weeks, Q.STREAM_WEEKS_SQL),
    (L.load_social_weeks, Q.SOCIAL_WEEKS_SQL),
    (L.load_ticket_weeks, Q.TICKET_WEEKS_SQL),
    (L.load_market_counts, Q.MARKET_COUNTS_SQL),
    (L.outer_join_metrics, Q.MARKET_COUNTS_SQL),
    (L.load_audience_static, Q.AUDIENCE_STATIC_SQL),
    (L.iso_week_key_job, Q.ISO_WEEK_SQL),
    (L.filter_platform, Q.PLATFORM_ROWS_SQL),
    (L.select_available, Q.AVAILABLE_AUDIENCE_SQL),
    (L.top_entities, Q.TOP_ARTISTS_SQL),
    (L.cohort_semi_join, Q.COHORT_SOCIAL_SQL),
    (L.join_period_facts, Q.PLAYS_WITH_FOLLOWING_SQL),
    (L.join_static_attributes, Q.PLAYS_WITH_AUDIENCE_SQL),
    (L.union_sources, Q.STACKED_TICKETS_SQL),
    (L.key_overlap, Q.SHARED_KEYS_SQL),
    (L.merge_sources_sum, Q.MARKET_TICKET_SUMS_SQL),
    (L.dedupe_keys, Q.FIRST_TICKET_NAME_SQL),
    (L.distinct_markets, Q.MARKET_PLAYS_DISTINCT_SQL),
    (L.dataset_summary, Q.PLAYS_SUMMARY_SQL),
    (L.missing_profile, Q.AUDIENCE_MISSING_SQL),
    (L.numeric_profile, Q.PLAYS_PROFILE_SQL),
    (L.join_coverage, Q.TICKET_COVERAGE_SQL),
    (L.sort_panel, Q.ORDERED_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:10], ids=[c[0].__name__ for c in CASES[:10]])
def test_matches_duckdb_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_sample_is_repeatable_and_bounded(spark, sf001):
    a = L.sample_rows(spark, sf001)
    b = L.sample_rows(spark, sf001).repartition(3)
    ra, rb = sorted(a.collect()), sorted(b.collect())
    assert len(ra) == 5000 and ra == rb
    small = L.sample_rows(spark, sf001, n=10**9)
    assert small.count() == L.load_stream_weeks(spark, sf001).count()


def test_sorted_positions_are_dense_and_ordered(spark, sf001):
    rows = L.sort_panel(spark, sf001).collect()
    assert [r["row_pos"] for r in rows] == list(range(len(rows)))
    keys = [(r["artist_id"], r["week"], -1 if r["number_of_streams"] is None else r["number_of_streams"]) for r in rows]
    assert keys == sorted(keys)


def test_headed_csv_feeds_load_like_parquet(spark, sf001, tmp_path):
    from panelcast.sources.feeds import read_feed

    for t in ("artist_mstreams_week", "artist_social_week"):
        (read_feed(spark, sf001, t).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(str(tmp_path / f"{t}.csv")))
    from_csv = L.load_stream_weeks(spark, str(tmp_path))
    assert_matches(from_csv, Q.STREAM_WEEKS_SQL, sf001)
    assert L.load_ticket_weeks(spark, str(tmp_path)).count() == 0
    assert L.join_period_facts(spark, str(tmp_path)).count() == L.join_period_facts(spark, sf001).count()


def test_missing_plays_feed_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        L.load_stream_weeks(spark, str(tmp_path))
    assert L.load_social_weeks(spark, str(tmp_path)).count() == 0


def without_feeds(spark, src, out, absent, dropped=()):
    """The feeds of ``src`` but for ``absent`` ones, less the ``dropped`` columns."""
    from panelcast.sources.schemas import FEEDS

    for t in set(FEEDS) - set(absent):
        spark.read.parquet(f"{src}/{t}.parquet").drop(*dropped).write.parquet(f"{out}/{t}.parquet")
    return str(out)


def test_absent_optional_feeds_are_empty_tables(spark, sf0001, tmp_path):
    from panelcast.sources.schemas import FEEDS

    bare = without_feeds(spark, sf0001, tmp_path / "bare", set(FEEDS) - {"artist_mstreams_week"})
    for job in (L.load_social_weeks, L.load_ticket_weeks, L.load_market_counts, L.load_audience_static):
        full, empty = job(spark, sf0001), job(spark, bare)
        assert empty.count() == 0 and empty.dtypes == full.dtypes
    plays = L.load_stream_weeks(spark, sf0001).count()
    assert L.join_static_attributes(spark, bare).count() == plays
    assert L.join_coverage(spark, bare).count() == L.join_coverage(spark, sf0001).count()
    one = without_feeds(spark, sf0001, tmp_path / "one", {"lsecondaryticket_artist_dma_week"})
    counts = L.load_market_counts(spark, one)
    assert counts.columns == L.load_market_counts(spark, sf0001).columns
    assert counts.where("dma_count_tickets_l is not null").count() == 0


def test_absent_columns_stay_absent(spark, sf0001, tmp_path):
    cut = without_feeds(spark, sf0001, tmp_path / "cut", (), ["platform_name", "avg_likes"])
    assert L.filter_platform(spark, cut).count() == spark.read.parquet(f"{sf0001}/artist_mstreams_week.parquet").count()
    assert set(L.select_available(spark, sf0001).columns) - set(L.select_available(spark, cut).columns) == {"avg_likes"}


def test_market_counts_of_large_feeds_are_dealt_out(spark, monkeypatch):
    from panelcast.functions import positions
    from panelcast.operators.aggregates import distinct_count_per_key

    monkeypatch.setattr(positions, "PART_ROWS", 100)
    rows = spark.range(3000).selectExpr("id % 10 as k", "if(id % 3 = 0, null, id % 7) as v")
    counts = distinct_count_per_key(rows, ["k"], "v", "n")
    assert "REPARTITION_BY_NUM, " in counts._jdf.queryExecution().toString()
    assert sorted(map(tuple, counts.collect())) == [(k, 7) for k in range(10)]


def test_outer_join_is_dealt_out_to_bounded_parts(spark, monkeypatch):
    from panelcast.functions import positions
    from panelcast.operators.joins import outer_join_all

    monkeypatch.setattr(positions, "PART_ROWS", 10)
    frames = [spark.range(i, 100 + i).select((F.col("id") % 100).alias("k"), F.col("id").alias(f"v{i}")).where(F.col("k") != i) for i in range(3)]
    joined = outer_join_all(frames, ["k"], size=300)
    assert joined.rdd.getNumPartitions() == 30
    rows = {r["k"]: (r["v0"], r["v1"], r["v2"]) for r in joined.collect()}
    assert len(rows) == joined.count() == 100
    assert rows[0] == (None, 100, 100) and rows[1] == (1, None, 101) and rows[2] == (2, 2, None) and rows[50] == (50, 50, 50)


def test_market_counts_are_joined_in_bounded_parts(spark, monkeypatch):
    from panelcast.functions import positions
    from panelcast.sources.feeds import market_counts

    monkeypatch.setattr(positions, "PART_ROWS", 100)
    day = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 2).cast("int"))
    feed = spark.range(3000).select((F.col("id") % 500).alias("artist_id"), (F.col("id") % 3000).alias("dma_id"), day.alias("start_date"))
    got = market_counts({"one": feed, "two": feed.where("artist_id < 100"), "three": None})
    assert got.rdd.getNumPartitions() == 36
    assert got.groupBy("one", "two", "three").count().orderBy("count").collect() == [(6, 6, None, 100), (6, None, None, 400)]
