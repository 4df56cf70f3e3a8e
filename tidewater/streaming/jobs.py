"""Structured Streaming jobs: file ingest with checkpointed progress, table-to-table
appends, a refreshed aggregate and event-time window aggregates.

Every query runs with ``availableNow``: it drains what has landed, stops, and a later
run resumes from the checkpoint without reprocessing. Sinks written through
``foreachBatch`` write each micro-batch under its own batch folder with overwrite, so a
batch replayed after a failure replaces its own output instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import CLAIM_STATUSES, PAYOR_TYPES, canonical
from tidewater.plans.banking import BANK_TXN_SCHEMA, MOST_TASK_ROWS, txn_clean
from tidewater.sources.claim_lines import data_lines, parse_claim_lines, split_good_bad

def run_available_now(writer) -> None:
    """Start a stream that processes everything available, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# ------------------------------------------------------------------ claim file ingest

def claim_file_lines(files: DataFrame) -> DataFrame:
    """One row per physical line of each whole-file row, with the file's header."""
    lines = F.split(F.col("value"), "\n", -1)
    trimmed = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return files.select("file_name", "file_modified", F.posexplode(trimmed).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "file_modified")


def read_claim_file_stream(spark: SparkSession, root: str, start_time: dt.datetime | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed claim files under ``root`` as a stream of whole files with lineage.

    The source file name comes from the file's folder ``file_name=<name>``, its landing
    time from the file's modification time. With ``start_time``, files that landed
    before it are skipped.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(root).select(
        "value",
        # the folder name is an escaped partition value inside a URI: undo both escapings
        F.url_decode(F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), r"file_name=([^/]+)/", 1)))
        .alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
    )
    if start_time is not None:
        raw = raw.filter(F.col("file_modified") >= F.lit(start_time))
    return raw


def parse_claim_file_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = claim_file_lines(files)
    header = lines.filter(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    with_header = lines.join(header, "file_name", "left")
    return split_good_bad(parse_claim_lines(data_lines(with_header)))


def ingest_claim_file_stream(spark: SparkSession, root: str, checkpoint: str, sink: str, quarantine: str,
                             start_time: dt.datetime | None = None) -> None:
    """Drain the landed claim files into the bronze sink and the quarantine, then stop."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_claim_file_rows(batch)
        good.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    stream = read_claim_file_stream(spark, root, start_time)
    run_available_now(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch")


# ------------------------------------------------------------------ table to table

def silver_claims(bronze: DataFrame) -> DataFrame:
    """Cleaned silver rows: statuses and payor types canonical, ids trimmed."""
    return bronze.filter(F.col("ClaimID").isNotNull()).select(
        "ClaimID", F.trim("ProviderID").alias("ProviderID"), F.trim("PayorID").alias("PayorID"),
        canonical("ClaimStatus", CLAIM_STATUSES).alias("ClaimStatus"),
        canonical("PayorType", PAYOR_TYPES).alias("PayorType"), "ClaimAmount", "ModifiedDate")


def stream_table_to_table(spark: SparkSession, source: str, schema, checkpoint: str, sink: str, transform
                          ) -> None:
    """Stream the appends of a Parquet table through ``transform`` into another table."""
    stream = spark.readStream.schema(schema).parquet(source)
    run_available_now(transform(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
                      .option("path", sink).outputMode("append"))


# ------------------------------------------------------------------ refreshed aggregate

def claim_status_counts(claims: DataFrame) -> DataFrame:
    return claims.groupBy(canonical("ClaimStatus", CLAIM_STATUSES).alias("status")).agg(
        F.count(F.lit(1)).alias("row_count"))


def refresh_aggregate(spark: SparkSession, source: str, schema, checkpoint: str, target: str, aggregate) -> None:
    """Keep an aggregate table current over a growing table: the complete aggregate is
    rewritten after every micro-batch (its size is bounded by the number of groups)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    stream = spark.readStream.schema(schema).parquet(source)
    run_available_now(aggregate(stream).writeStream.outputMode("complete").foreachBatch(write_batch)
                      .option("checkpointLocation", checkpoint))


# ------------------------------------------------------------------ event-time windows

def read_txn_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(BANK_TXN_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def window_summaries(rows: DataFrame, keys: list[str], ts: str, value: str, tie: str | None = None,
                     size: str = "1 day", slide: str | None = None) -> DataFrame:
    """Mergeable summary of each key and event-time window: count, total, high, low, first and last event."""
    event = F.struct(F.col(ts).alias("ts"), F.col(tie or ts).alias("tie"), F.col(value).alias("value"))
    return rows.filter(F.col(ts).isNotNull()).groupBy(*keys, F.window(ts, size, slide)).agg(
        F.count(F.lit(1)).alias("count"), F.sum(value).alias("total"), F.max(value).alias("high"),
        F.min(value).alias("low"), F.min(event).alias("first"), F.max(event).alias("last"))


def merged_summaries(parts: DataFrame, keys: list[str], most_rows: int = MOST_TASK_ROWS) -> DataFrame:
    """One row per key and window from the summaries of any number of micro-batches, in tasks whose number grows with them.

    More than ``most_rows`` summaries are dealt by key and window before they are merged. Merged where they are
    read, a task would hold all groups of its share of the files.
    """
    count = parts.count()
    usual = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = parts.repartition(max(usual, -(-count // most_rows)), *keys, "window") if count > most_rows else parts
    return _with_prices(_merged(dealt, keys), keys)


def _merged(parts: DataFrame, keys: list[str]) -> DataFrame:
    total = parts.schema["total"].dataType
    return parts.groupBy(*keys, "window").agg(
        F.sum("count").alias("count"), F.sum("total").cast(total).alias("total"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.min("first").alias("first"), F.max("last").alias("last"))


def _with_prices(merged: DataFrame, keys: list[str]) -> DataFrame:
    return merged.select(*keys, "window", F.col("first.value").alias("open"), "high", "low",
                         F.col("last.value").alias("close"), "count", "total")


def sliding_from_panes(panes: DataFrame, keys: list[str], size: int, slide: int) -> DataFrame:
    """Merged summaries of windows of ``size`` that start every ``slide`` (microseconds), from those of shorter panes.

    A pane lies wholly inside or outside of each window. Its summary is copied to the windows around it, so the
    copies grow with the panes and not with the events. All panes of a key are in one task, where its windows are made.
    """
    pane = F.unix_micros("window.start")
    latest = pane - F.pmod(pane, F.lit(slide))
    starts = F.sequence(latest, latest - F.lit(slide) * F.floor((latest + F.lit(size - 1) - pane) / F.lit(slide)), F.lit(-slide))
    window = F.struct(F.timestamp_micros("_start").alias("start"), F.timestamp_micros(F.col("_start") + size).alias("end"))
    together = panes.repartition(*keys) if keys else panes
    return _merged(_merged(together, keys).withColumn("_start", F.explode(starts)).withColumn("window", window), keys)


def _micros(spark: SparkSession, *intervals: str) -> list[int]:
    """Lengths of intervals such as ``7 days``."""
    epoch = F.timestamp_seconds(F.lit(0))
    return list(spark.range(1).select(*(F.unix_micros(epoch + F.expr(f"interval {i}")) for i in intervals)).first())


def stream_time_windows(spark: SparkSession, stream: DataFrame, keys: list[str], ts: str, value: str, base: str,
                        tie: str | None = None, size: str = "1 day", slide: str | None = None) -> DataFrame:
    """Running open, high, low, close, count and total per key and tumbling or sliding window.

    Each micro-batch adds its own summaries under ``base`` and the summaries are merged on
    reading. Sliding windows share summaries of the longest panes that they are made of. No state is kept between batches, so a row counts however late it arrives, and a
    replayed batch replaces its own summaries.
    """
    width, step = _micros(spark, size, slide or size)
    if not 0 < step <= width:
        raise ValueError(f"windows of {size} cannot start every {slide}")
    pane = f"{math.gcd(width, step)} microseconds"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        window_summaries(batch, keys, ts, value, tie, pane).write.mode("overwrite").parquet(
            f"{base}/summaries/batch={batch_id}")

    run_available_now(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/_checkpoint"))
    panes = spark.read.parquet(f"{base}/summaries")
    return merged_summaries(panes, keys) if step == width else _with_prices(sliding_from_panes(panes, keys, width, step), keys)


def txn_windows(spark: SparkSession, stream: DataFrame, base: str, size: str = "1 day", slide: str | None = None) -> DataFrame:
    """Per account and UTC day, or sliding window: count and total amount of all transactions that streamed in."""
    days = stream_time_windows(spark, txn_clean(stream), ["account_id"], "transaction_date", "amount", base, None, size, slide)
    return days.select("account_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       F.col("count").alias("txn_count"), F.col("total").alias("total_amount"))


def txn_running_ohlc(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    """Running open, high, low, close and count per account and UTC day."""
    priced = txn_clean(stream).filter(F.col("amount").isNotNull())
    days = stream_time_windows(spark, priced, ["account_id"], "transaction_date", "amount", base, "transaction_id")
    return days.select("account_id", F.to_date(F.col("window.start")).alias("day"), "open", "high", "low", "close",
                       F.col("count").alias("txn_count"))


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic from a given offset (needs the Kafka connector on the cluster)."""
    from tidewater.sources.io import has_source

    if not has_source(spark, "kafka"):
        raise RuntimeError("the kafka data source is not available in this session")
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", starting_offsets).load()
            .select(F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition", "offset",
                    "timestamp"))


# ------------------------------------------------------------------ generic names

def stream_file_ingest(spark: SparkSession, root: str, fmt: str, schema, checkpoint: str, sink: str,
                       glob: str | None = None, start_time: dt.datetime | None = None) -> None:
    """Pick up new files under ``root`` once (declared schema, optional glob), add the
    source file name and modification time, append to ``sink``; drains and stops.
    Rerunning with the same checkpoint resumes without reprocessing files."""
    r = spark.readStream.format(fmt).schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    df = r.load(root).withColumns({"source_file": F.col("_metadata.file_path"),
                                   "file_modified": F.col("_metadata.file_modification_time")})
    if start_time is not None:
        df = df.filter(F.col("file_modified") >= F.lit(start_time))
    run_available_now(df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                      .option("path", sink).outputMode("append"))


stream_resume = stream_file_ingest  # the same call with the same checkpoint resumes


def stream_new_files_only(spark: SparkSession, root: str, fmt: str, schema, checkpoint: str, sink: str,
                          start_time: dt.datetime) -> None:
    stream_file_ingest(spark, root, fmt, schema, checkpoint, sink, start_time=start_time)


def stream_schema_drift(spark: SparkSession, root: str, checkpoint: str, sink: str, quarantine: str) -> None:
    """Claim files whose layout gains columns: every file is parsed by its own header, so
    a new column is picked up without a restart and older files give NULL for it."""
    ingest_claim_file_stream(spark, root, checkpoint, sink, quarantine)


stream_kafka_source = read_kafka
