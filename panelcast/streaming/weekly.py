"""Weekly aggregates and keyed upserts maintained by Structured Streaming.

A feed folder is read as a file stream (each delivered file is new input).
Progress and aggregation state live in a checkpoint, so a query that stops
and restarts resumes where it left off: no row is counted twice or lost.

Results go to a stored table with one row per key: each micro-batch merges its
updated rows into the weeks they belong to (``KeyedTable``). Late rows for old weeks
simply update their key; no watermark drops them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import iso_week_key
from panelcast.operators.filters import filter_platform
from panelcast.session import run_dir
from panelcast.sources.schemas import FEEDS

PLAYS = "artist_mstreams_week"
MARKET_PLAYS = "artist_mstreams_dma_week"


def read_feed_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed below ``source_dir`` as a stream with the declared schema: files, or
    folders of part files, whose names begin with the table's. A limit of files per
    batch is the caller's choice; without one a batch takes all that is there."""
    reader = spark.readStream.schema(FEEDS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


class KeyedTable:
    """A stored table with one row per key, cut into parts by one of the keys, a week or
    date: its first 4 ``letters`` are the year; more of them give smaller parts.

    A batch rewrites only the parts that its rows fall in, so a delivery costs as much as
    the periods it holds, however long the history. Every version lists where
    each part was last written; it counts once that list is complete, and a replayed batch
    writes the same version again. What this object wrote and no recent version uses is
    removed.
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str] = (), part: str = "week", letters: int = 4):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.part = F.substring(F.col(part).cast("string"), 1, letters)
        self._written: set[tuple[int, str]] = set()
        self._listed: list[int] = []

    def _fs(self, spark: SparkSession, path: str):
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        return root.getFileSystem(spark._jsc.hadoopConfiguration()), root

    def versions(self, spark: SparkSession) -> list[int]:
        """Complete versions, oldest first."""
        fs, root = self._fs(spark, f"{self.path}/parts")
        if not fs.exists(root):
            return []
        child = spark._jvm.org.apache.hadoop.fs.Path
        found = [f.getPath() for f in fs.listStatus(root)]
        return sorted(int(p.getName().split("=")[1]) for p in found if fs.exists(child(p, "_SUCCESS")))

    def parts(self, spark: SparkSession, version: int) -> dict[str, int]:
        """The batch that last wrote each part, as of ``version``."""
        rows = spark.read.schema("part string, batch bigint").parquet(f"{self.path}/parts/version={version}")
        return {r["part"]: r["batch"] for r in rows.collect()}

    def _read(self, spark: SparkSession, schema, places: dict[str, int]) -> DataFrame:
        if not places:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{self.path}/rows/batch={b}/_part={p}" for p, b in places.items()])

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rows = df.drop(*self.order).persist()
        earlier = [v for v in self.versions(spark) if v < batch_id]
        places = self.parts(spark, earlier[-1]) if earlier else {}
        # As many parts as the batch has periods.
        touched = [r["part"] for r in rows.select(self.part.alias("part")).distinct().collect()]
        before = self._read(spark, rows.schema, {p: places[p] for p in touched if p in places})
        merged = before.join(rows.select(*self.keys), self.keys, "left_anti").unionByName(rows)
        merged.withColumn("_part", self.part).hint("rebalance", "_part").write.mode("overwrite").partitionBy("_part").parquet(
            f"{self.path}/rows/batch={batch_id}"
        )
        rows.unpersist()
        places |= dict.fromkeys(touched, batch_id)
        listed = spark.createDataFrame(list(places.items()), "part string, batch bigint")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/parts/version={batch_id}")
        self._written |= {(batch_id, p) for p in touched}
        self._listed.append(batch_id)
        self._remove_unused(spark)

    def _remove_unused(self, spark: SparkSession) -> None:
        while len(self._listed) > 2:
            fs, old = self._fs(spark, f"{self.path}/parts/version={self._listed.pop(0)}")
            fs.delete(old, True)
            used = {(b, p) for v in self.versions(spark) for p, b in self.parts(spark, v).items()}
            for batch, name in self._written - used:
                fs, old = self._fs(spark, f"{self.path}/rows/batch={batch}/_part={name}")
                fs.delete(old, True)
            self._written &= used

    def current(self, spark: SparkSession) -> DataFrame:
        """The rows of the latest version."""
        places = self.parts(spark, self.versions(spark)[-1])
        paths = [f"{self.path}/rows/batch={b}/_part={p}" for p, b in places.items()]
        return spark.read.parquet(*paths) if paths else spark.read.parquet(f"{self.path}/rows")


def run_to_end(stream: DataFrame, sink: KeyedTable, checkpoint: str, output_mode: str = "update",
               restarts: int = 0) -> None:
    """Process everything available, resuming from ``checkpoint``; each restart
    starts the query again from its checkpoint."""
    for _ in range(restarts + 1):
        query = (
            stream.writeStream.outputMode(output_mode).foreachBatch(sink.write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()


def spotify_weeks(stream: DataFrame, platform: str = "spotify") -> DataFrame:
    rows = filter_platform(stream, platform).where(
        F.col("artist_id").isNotNull() & F.col("week_start_date").isNotNull())
    return rows.withColumn("week", iso_week_key("week_start_date"))


def weekly_totals(stream: DataFrame) -> DataFrame:
    """Total plays (NULL if all NULL) and kept rows per artist and week."""
    return spotify_weeks(stream).groupBy("artist_id", "week").agg(
        F.sum("number_of_streams").alias("total_streams"), F.count(F.lit(1)).alias("n_rows"))


def market_counts(stream: DataFrame) -> DataFrame:
    """Distinct non-null markets per artist and week; state per key is its set
    of markets, bounded by the fixed market list."""
    rows = stream.where(F.col("artist_id").isNotNull() & F.col("week_start_date").isNotNull())
    return rows.groupBy("artist_id", iso_week_key("week_start_date").alias("week")).agg(
        F.size(F.collect_set("dma_id")).cast("bigint").alias("dma_count_streams"))


def maintain(
    spark: SparkSession, stream: DataFrame, keys: Sequence[str], out: str, restarts: int = 1,
) -> DataFrame:
    sink = KeyedTable(f"{out}/table", keys)
    run_to_end(stream, sink, f"{out}/checkpoint", restarts=restarts)
    return sink.current(spark)


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spotify plays totals and row counts per artist and week, kept by a
    restartable stream over the plays feed."""
    out = run_dir(spark, "stream_weekly_totals")
    stream = read_feed_stream(spark, data_dir, PLAYS)
    return maintain(spark, weekly_totals(stream), ["artist_id", "week"], out)


def stream_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-market counts per artist and week kept by a restartable stream."""
    out = run_dir(spark, "stream_market_counts")
    stream = read_feed_stream(spark, data_dir, MARKET_PLAYS)
    return maintain(spark, market_counts(stream), ["artist_id", "week"], out)


UPSERT_KEYS = ["artist_id", "platform_id", "week_start_date"]
ARRIVAL = ["file_modification_time", "file_path", "row_index"]


def deliveries_with_arrival(stream: DataFrame) -> DataFrame:
    """Rows with their arrival order: file time, file name, position in the file."""
    return stream.select("*", *[F.col(f"_metadata.{c}").alias(c) for c in ARRIVAL])


def upsert_batch(sink: KeyedTable):
    """foreachBatch body: the last-arriving row per key of this delivery."""
    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.where(F.col("artist_id").isNotNull() & F.col("platform_id").isNotNull()
                        & F.col("week_start_date").isNotNull())
        values = [c for c in rows.columns if c not in sink.keys]
        last = rows.groupBy(*sink.keys).agg(
            F.max_by(F.struct(*values), F.struct(*ARRIVAL)).alias("v")).select(*sink.keys, "v.*")
        sink.write_batch(last, batch_id)
    return write


def upsert_weekly_streams(spark: SparkSession, data_dir: str, restarts: int = 1) -> DataFrame:
    """Each plays delivery merged into a fact table keyed by artist, platform and
    week; a restated row replaces the earlier value for its key."""
    out = run_dir(spark, "upsert_weekly_streams")
    sink = KeyedTable(f"{out}/table", UPSERT_KEYS, ARRIVAL, "week_start_date")
    stream = deliveries_with_arrival(read_feed_stream(spark, data_dir, PLAYS))
    for _ in range(restarts + 1):
        (stream.writeStream.foreachBatch(upsert_batch(sink))
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
         .awaitTermination())
    return sink.current(spark)
