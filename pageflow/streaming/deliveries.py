"""Keeping results up to date as raw hourly log files land, with safe restarts.

Each micro-batch holds whole deliveries (all lines of one landed file). A
``foreachBatch`` handler records, under a state folder on shared storage:

- ``deliveries/batch=N``: the deliveries of batch N that count (fitting name,
  and not too late when a cutoff is set), with their landing times;
- ``late/batch=N``: deliveries dropped for landing too late;
- ``rejected/batch=N``: deliveries whose file name lacks the hourly shape;
- ``contrib/batch=N/date=D``: what each delivery contributes to the result.

Every write replaces the folder of its batch number, so a batch that is
replayed after a crash rewrites the same files, and Structured Streaming's
checkpoint (``_checkpoint``) records which files each batch read. A file path's
current delivery is always the one with the greatest landing time over all
recorded batches, whatever order files arrive in; an older copy arriving late
changes nothing, and a newer one supersedes the earlier contribution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions.filenames import HOURLY_NAME, base_name, name_fits, name_timestamp
from pageflow.functions.timestamps import hours_between
from pageflow.operators.logs import lines_mentioning, parse_pageviews
from pageflow.schemas import RAW_LINE_SCHEMA
from pageflow.sources.hourly_totals import read_hourly_totals, rewrite_hours


def landing_stream(spark: SparkSession, landing: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed raw lines with columns file_path, landed_at, line.

    ``fmt='parquet'`` reads landed tables of those columns; ``fmt='text'``
    reads raw log files, taking the path and modification time of each file.
    A file counts however old its modification time is. Each landed file needs
    a path of its own: one that is overwritten in place isn't read again.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "parquet":
        return reader.schema(RAW_LINE_SCHEMA).parquet(landing)
    if fmt == "text":
        return reader.option("lineSep", "\n").text(landing).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
            F.col("value").alias("line"),
        )
    raise ValueError(f"unsupported landing format {fmt!r}")


@dataclass
class DeliveryLedger:
    """The durable state folder of one streaming job."""

    root: str
    contribution: str  # DDL of what a delivery contributes, without its date
    max_delay_hours: float | None = None

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    # -- per batch -------------------------------------------------------
    def record(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's deliveries; returns the counted ones (file_path, landed_at)."""
        d = batch.groupBy("file_path", "landed_at").agg(F.count(F.lit(1)).alias("lines"))
        d = d.withColumn("name_ok", name_fits("file_path")).withColumn("file_time", name_timestamp("file_path"))
        d = d.withColumn("delay_hours", hours_between("file_time", "landed_at")).persist()
        self._write(d.filter(~F.col("name_ok")).select("file_path", "landed_at", "lines"), "rejected", batch_id)
        counted = d.filter("name_ok")
        if self.max_delay_hours is not None:
            too_late = F.col("file_time").isNull() | (F.col("delay_hours") > self.max_delay_hours)
            self._write(counted.filter(too_late).select("file_path", "landed_at", "file_time", "delay_hours"),
                        "late", batch_id)
            counted = counted.filter(~too_late)
        counted = counted.select("file_path", "landed_at")
        self._write(counted, "deliveries", batch_id)
        d.unpersist()
        return batch.sparkSession.read.schema(counted.schema).parquet(self._batch_path("deliveries", batch_id))

    def _batch_path(self, part: str, batch_id: int) -> str:
        return f"{self.path(part)}/batch={batch_id}"

    def _write(self, df: DataFrame, part: str, batch_id: int, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._batch_path(part, batch_id))

    def write_contributions(self, contrib: DataFrame, batch_id: int) -> None:
        self._write(contrib, "contrib", batch_id, partition_by=["date"])

    # -- current state ---------------------------------------------------
    def _read(self, spark: SparkSession, part: str, columns: str) -> DataFrame:
        """All batches of ``part``; empty if none has written a row yet."""
        schema = f"{columns}, batch int"
        try:
            return spark.read.schema(schema).parquet(self.path(part))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def deliveries(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "deliveries", "file_path string, landed_at timestamp_ntz")

    def contributions(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "contrib", f"file_path string, landed_at timestamp_ntz, {self.contribution}, date int")

    def current_contributions(self, spark: SparkSession, dates: list[int] | None = None) -> DataFrame:
        """Contributions of current deliveries only, optionally of some dates.

        A file path's current delivery has its greatest counted landing time.
        ``dates`` prunes the date folders that are read, so a batch touching a
        few hours does not read the whole history.
        """
        latest = self.deliveries(spark).groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
        found = self.contributions(spark)
        if dates is not None:
            found = found.filter(F.col("date").isin(dates))
        return found.join(latest, ["file_path", "landed_at"], "left_semi").drop("batch")

    def listing(self, spark: SparkSession, part: str) -> DataFrame:
        """Recorded rows of ``part``: 'rejected' or 'late' deliveries."""
        columns = {"rejected": "lines bigint", "late": "file_time timestamp_ntz, delay_hours double"}[part]
        return self._read(spark, part, f"file_path string, landed_at timestamp_ntz, {columns}").drop("batch").distinct()


def _stamp_counted(batch: DataFrame, counted: DataFrame) -> DataFrame:
    """The batch's non-empty lines of counted deliveries, stamped with their file's date and time."""
    stamps = counted.select(
        "file_path",
        "landed_at",
        F.concat(
            F.regexp_extract(base_name("file_path"), HOURLY_NAME, 1), F.lit(" "),
            F.regexp_extract(base_name("file_path"), HOURLY_NAME, 2), F.lit(" "),
        ).alias("stamp"),
    )
    return batch.filter(F.col("line") != "").join(stamps, ["file_path", "landed_at"]).select(
        "file_path", "landed_at", F.concat("stamp", "line").alias("line")
    )


class IngestJob:
    """Dated lines of each file path's latest delivery, kept as files land."""

    def __init__(self, state: str):
        self.ledger = DeliveryLedger(state, "line string")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        counted = self.ledger.record(batch, batch_id)
        lines = _stamp_counted(batch, counted)
        lines.withColumn("date", F.substring("line", 1, 8)).write.mode("overwrite").partitionBy("date").parquet(
            self.ledger._batch_path("contrib", batch_id)
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.ledger.current_contributions(spark).select("file_path", "line")


class HourlyJob:
    """Hourly hits and rows per language, optionally for one topic, updated hour by hour.

    After each batch the hours it touched are recomputed from the current
    contributions and rewritten in the result table; other hours are untouched.
    """

    def __init__(self, state: str, regex: str | None = None, max_delay_hours: float | None = None):
        self.ledger = DeliveryLedger(state, "hour int, lang string, hits bigint, rows bigint", max_delay_hours)
        self.regex = regex

    @property
    def result_path(self) -> str:
        return self.ledger.path("result")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = self.ledger.record(batch, batch_id)
        # Deliveries are recorded from all lines; only lines that can hold a
        # matching page are stamped and parsed.
        lines = batch if self.regex is None else lines_mentioning(batch, [self.regex])
        rows = parse_pageviews(_stamp_counted(lines, counted), keep=("file_path", "landed_at"))
        if self.regex is not None:
            rows = rows.filter(F.col("page").rlike(self.regex))
        contrib = rows.groupBy("file_path", "landed_at", "date", "hour", "lang").agg(
            F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("rows")
        )
        self.ledger.write_contributions(contrib, batch_id)
        # Hours this batch can change: those of its counted files, including
        # files whose new delivery has no matching rows at all.
        hours = (
            counted.select(
                F.regexp_extract(base_name("file_path"), HOURLY_NAME, 1).cast("int").alias("date"),
                F.regexp_extract(base_name("file_path"), HOURLY_NAME, 2).cast("int").alias("hour"),
            )
            .distinct()
            .persist()
        )
        # A batch's files cover a bounded set of dates, gathered to prune the read.
        dates = sorted({r["date"] for r in hours.select("date").distinct().collect()})
        if not dates:
            hours.unpersist()
            return
        current = self.ledger.current_contributions(spark, dates)
        touched = current.join(hours, ["date", "hour"], "left_semi")
        totals = touched.groupBy("date", "hour", "lang").agg(F.sum("hits").alias("hits"), F.sum("rows").alias("rows"))
        rewrite_hours(totals, hours, self.result_path)
        hours.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        try:
            return read_hourly_totals(spark, self.result_path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return spark.createDataFrame([], "date int, hour int, lang string, hits bigint, rows bigint")
            raise


class LanguageCountJob:
    """Parsed rows and hits per language of the current deliveries, as a running count.

    Each batch turns into a change per language: the contributions of
    deliveries that became current minus those of the deliveries they replaced.
    The change is added to the previous version of the counts, and the result
    is written as the batch's version; readers take the newest version. The
    work per batch is proportional to the batch and the number of languages,
    not to the history.
    """

    def __init__(self, state: str):
        self.ledger = DeliveryLedger(state, "lang string, n bigint, hits bigint")

    @property
    def counts_path(self) -> str:
        return self.ledger.path("counts")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = self.ledger.record(batch, batch_id)
        rows = parse_pageviews(_stamp_counted(batch, counted), keep=("file_path", "landed_at"))
        contrib = rows.groupBy("file_path", "landed_at", "date", "lang").agg(
            F.count(F.lit(1)).alias("n"), F.sum("hits").alias("hits")
        )
        self.ledger.write_contributions(contrib, batch_id)

        log = self.ledger.deliveries(spark)
        paths = counted.select("file_path").distinct()
        mine = log.join(paths, "file_path", "left_semi")
        before = mine.filter(F.col("batch") < batch_id).groupBy("file_path").agg(F.max("landed_at").alias("old_at"))
        after = mine.groupBy("file_path").agg(F.max("landed_at").alias("new_at"))
        changed = after.join(before, "file_path", "left").filter(
            F.col("old_at").isNull() | (F.col("new_at") != F.col("old_at"))
        )
        # New deliveries were recorded by this batch and replaced ones by the
        # batches listed in the log; only those batch folders are read. The list
        # is bounded by the number of files in this batch.
        replaced = mine.join(
            changed.filter(F.col("old_at").isNotNull()).select("file_path", F.col("old_at").alias("landed_at")),
            ["file_path", "landed_at"],
            "left_semi",
        )
        batches = sorted({batch_id} | {r["batch"] for r in replaced.select("batch").distinct().collect()})
        contributions = (
            self.ledger.contributions(spark)
            .filter(F.col("batch").isin(batches))
            .select("file_path", "landed_at", "lang", "n", "hits")
        )
        added = contributions.join(
            changed.select("file_path", F.col("new_at").alias("landed_at")), ["file_path", "landed_at"], "left_semi"
        )
        removed = contributions.join(
            changed.filter(F.col("old_at").isNotNull()).select("file_path", F.col("old_at").alias("landed_at")),
            ["file_path", "landed_at"],
            "left_semi",
        ).select("file_path", "landed_at", "lang", (-F.col("n")).alias("n"), (-F.col("hits")).alias("hits"))
        delta = added.unionByName(removed).groupBy("lang").agg(F.sum("n").alias("dn"), F.sum("hits").alias("dh"))

        previous = self._version_before(spark, batch_id)
        merged = previous.join(delta, "lang", "full_outer").select(
            "lang",
            (F.coalesce("n", F.lit(0)) + F.coalesce("dn", F.lit(0))).cast("bigint").alias("n"),
            (F.coalesce("hits", F.lit(0)) + F.coalesce("dh", F.lit(0))).cast("bigint").alias("hits"),
        )
        merged.filter(F.col("n") != 0).write.mode("overwrite").parquet(f"{self.counts_path}/version={batch_id}")

    def _version_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        empty = spark.createDataFrame([], "lang string, n bigint, hits bigint")
        try:
            versions = spark.read.parquet(self.counts_path).filter(F.col("version") < batch_id)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return empty
            raise
        newest = versions.agg(F.max("version")).first()[0]
        if newest is None:
            return empty
        return versions.filter(F.col("version") == newest).select("lang", "n", "hits")

    def result(self, spark: SparkSession) -> DataFrame:
        try:
            versions = spark.read.parquet(self.counts_path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return spark.createDataFrame([], "lang string, n bigint, hits bigint")
            raise
        newest = versions.agg(F.max("version")).first()[0]
        return versions.filter(F.col("version") == newest).select("lang", "n", "hits")


def run_until_caught_up(stream: DataFrame, job, checkpoint: str, name: str | None = None) -> None:
    """Process every file landed so far, then stop; rerun later with the same checkpoint to resume."""
    writer = stream.writeStream.foreachBatch(job.handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
