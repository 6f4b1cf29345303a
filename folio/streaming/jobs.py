"""Streaming jobs over arriving feed responses, decoded entries and run events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folio.config import DEFAULT_MAX_AGE_DAYS, DEFAULT_MIN_SCORE
from folio.operators.maintenance import merged_rows, upsert_stats
from folio.operators.normalize import normalize_entries
from folio.operators.synclog import apply_states, run_states
from folio.operators.topics import preset_matches
from folio.operators.validation import error_list
from folio.plans.curation import curate_feeds, curation_funnel, sync_raw_entries
from folio.schema import PAPER, PUBLIC_COLUMNS, STORED_COLUMNS, STORED_PAPER, SYNC_LOG
from folio.sources.sinks import in_order, write_once
from folio.streaming.store import ChangedTable, EpochLog

# Rows that streams put out.
CURATED = StructType([*StructType().add("fetch_id", "long").add("position", "integer"), *PAPER])
FUNNEL = StructType().add("fetch_id", "long").add("fetched", "long").add("recent", "long").add("passed", "long")
ALERT = StructType().add("name", "string").add("batch_id", "long").add("position", "integer").add("id", "string").add("score", "integer")
ANSWER = StructType([
    *StructType().add("request_id", "long").add("paper_id", "string").add("found", "boolean"),
    *(f for f in STORED_PAPER if f.name in PUBLIC_COLUMNS and f.name != "id"),
])

# When a micro-batch was first planned; Spark keeps this value if the batch is repeated.
ARRIVED = "_arrived"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet input with a fixed schema (new files become new micro-batches).

    ``path`` is a folder that receives files, or a single file, which is watched
    through its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not _is_directory(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def run_to_completion(stream: DataFrame, handler, checkpoint: str, timeout: float | None = None, mode: str = "append") -> None:
    """Process everything available now through ``handler(df, epoch)``, then stop.

    Progress lives in ``checkpoint``: a rerun skips what was done, and a micro-batch
    interrupted before its commit is replayed with the same epoch. ``timeout`` (seconds)
    ends a stream that takes longer with an error; without it a stream may run on.
    ``mode`` is the output mode, which a stream with aggregates chooses.
    """
    q = (
        stream.withColumn(ARRIVED, F.current_timestamp()).writeStream.outputMode(mode).foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if timeout is None:
        q.awaitTermination()
    elif not q.awaitTermination(timeout):
        q.stop()
        raise TimeoutError(f"stream did not finish within {timeout} s")
    if q.exception() is not None:
        raise q.exception()


def _batch_time(df: DataFrame):
    """The time of a micro-batch, the same when it is repeated."""
    first = df.select(F.unix_micros(ARRIVED)).first()
    return F.timestamp_micros(F.lit(first[0])) if first else F.current_timestamp()


def upsert_entry_stream(spark: SparkSession, entries: DataFrame, base: DataFrame, root: str) -> ChangedTable:
    """Keep the paper table current from a stream of raw entry batches.

    Each micro-batch is normalized and merged by id into the previous version: the
    greatest (batch_id, position) wins, late and repeated rows overwrite, and new ids
    get the micro-batch time as created_at.
    """
    table = ChangedTable(spark, os.path.join(root, "papers"), base.select(*STORED_COLUMNS))

    def handle(df: DataFrame, epoch: int) -> None:
        prev = table.read(epoch - 1)
        merged = merged_rows(prev, normalize_entries(df), ("batch_id", "position"), as_of=_batch_time(df))
        table.write(merged, epoch)

    run_to_completion(entries, handle, os.path.join(root, "checkpoint"))
    return table


def incremental_sync(spark: SparkSession, fetches: DataFrame, base: DataFrame, root: str,
                     first_run: int = 1) -> tuple[ChangedTable, EpochLog]:
    """Ingest newly arriving responses: raw-sync each micro-batch into the table and log it.

    Runs are numbered from ``first_run``: one more than the greatest id of the log they will join.

    Returns the versioned paper table and the per-batch sync log (one completed run
    per micro-batch with fetched, new and updated counts).
    """
    table = ChangedTable(spark, os.path.join(root, "papers"), base.select(*STORED_COLUMNS))
    log = EpochLog(spark, os.path.join(root, "sync_log"), SYNC_LOG)

    def handle(df: DataFrame, epoch: int) -> None:
        prev = table.read(epoch - 1)
        incoming = sync_raw_entries(df)
        merged = merged_rows(prev, incoming, ("fetch_id", "position"), as_of=_batch_time(df))
        table.write(merged, epoch)
        stats = upsert_stats(prev, incoming)
        one = F.min("query") == F.max("query")
        queries = df.agg(F.when(one, F.min("query")).otherwise(F.lit("(several queries)")).alias("query"))
        # Both sides are one-row global aggregates, so this join yields one row.
        row = stats.crossJoin(queries).select(
            F.lit(first_run + int(epoch)).cast("bigint").alias("id"),
            "query",
            F.col("papers_fetched").cast("int"),
            F.col("papers_new").cast("int"),
            F.col("papers_updated").cast("int"),
            _batch_time(df).alias("started_at"),
            _batch_time(df).alias("completed_at"),
            F.lit("completed").alias("status"),
        )
        log.write(row, epoch)

    run_to_completion(fetches, handle, os.path.join(root, "checkpoint"))
    return table, log


def curate_stream(spark: SparkSession, fetches: DataFrame, base: DataFrame, root: str, as_of=None,
                  max_age_days: int = DEFAULT_MAX_AGE_DAYS, min_score: int = DEFAULT_MIN_SCORE):
    """Curate responses as they arrive: kept rows, funnel counts and the stored table.

    Parameters are fixed for the whole stream. Returns (kept rows, funnel, paper table).
    """
    kept_log = EpochLog(spark, os.path.join(root, "curated"), CURATED)
    funnel_log = EpochLog(spark, os.path.join(root, "funnel"), FUNNEL)
    table = ChangedTable(spark, os.path.join(root, "papers"), base.select(*STORED_COLUMNS))

    def handle(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        try:
            kept = curate_feeds(df, as_of, max_age_days, min_score)
            kept_log.write(kept, epoch)
            funnel_log.write(curation_funnel(df, as_of, max_age_days, min_score), epoch)
            curated = kept_log.read().where(F.col("epoch") == epoch).drop("epoch")
            merged = merged_rows(table.read(epoch - 1), curated, ("fetch_id", "position"), as_of=_batch_time(df))
            table.write(merged, epoch)
        finally:
            df.unpersist()

    run_to_completion(fetches, handle, os.path.join(root, "checkpoint"))
    return kept_log, funnel_log, table


def validation_count_stream(spark: SparkSession, entries: DataFrame, root: str) -> EpochLog:
    """Running data-quality totals over the entry stream, emitted after each micro-batch.

    A global streaming aggregation: Spark keeps the four running sums in its state
    store, so each micro-batch only reads its own rows.
    """
    flags = normalize_entries(entries).select(F.size(error_list()).alias("n"))
    totals = flags.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("n") == 0).alias("valid"),
        F.count_if(F.col("n") > 0).alias("invalid"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("errors"),
    )
    out = EpochLog(spark, os.path.join(root, "totals"), totals.schema)

    def handle(df: DataFrame, epoch: int) -> None:
        out.write(df, epoch)

    q = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return out


def latest_totals(log: EpochLog) -> DataFrame:
    """The totals emitted by the last micro-batch."""
    t = log.read()
    last = t.agg(F.max("epoch").alias("epoch"))
    return t.join(last, "epoch").select("total", "valid", "invalid", "errors")


def sync_log_stream(spark: SparkSession, events: DataFrame, base_log: DataFrame, root: str) -> ChangedTable:
    """Maintain the sync log from arriving run events, whatever their arrival order.

    Spark keeps what the events of each run come to (``run_states``) from one micro-batch to
    the next, so a micro-batch reads only its own events and writes only the runs they
    touch. Late events take their place by event time, and repeats count once.
    """
    table = ChangedTable(spark, os.path.join(root, "sync_log"), base_log)

    def handle(states: DataFrame, epoch: int) -> None:
        touched = states.drop(ARRIVED)
        table.write(apply_states(base_log.join(touched.select("id"), "id", "left_semi"), touched), epoch)

    run_to_completion(run_states(events), handle, os.path.join(root, "checkpoint"), mode="update")
    return table


def topic_alert_stream(spark: SparkSession, entries: DataFrame, presets: DataFrame, root: str, as_of=None) -> EpochLog:
    """Alerts for arriving entries that match a preset's query within its limits.

    Each row is judged on its own normalized values; presets are a small fixed table.
    """
    out = EpochLog(spark, os.path.join(root, "alerts"), ALERT)

    def handle(df: DataFrame, epoch: int) -> None:
        rows = normalize_entries(df.dropDuplicates(["batch_id", "position"]))
        keyed = rows.withColumn("_row", F.struct("batch_id", "position"))
        hits = preset_matches(keyed, presets, as_of, key="_row").where("kept")
        alerts = hits.join(keyed.select("_row", "batch_id", "position", "id"), "_row").select(
            "name", "batch_id", "position", "id", "score"
        )
        out.write(alerts, epoch)

    run_to_completion(entries, handle, os.path.join(root, "checkpoint"))
    return out


def lookup_stream(spark: SparkSession, requests: DataFrame, papers: DataFrame, root: str) -> EpochLog:
    """Answer arriving lookup requests (request_id, paper_id) from the paper table, one answer each.

    The table is first stored in id order, with the ids that each file spans; a micro-batch
    then reads only the files that can hold its ids. Unknown and NULL ids are answered as not found.
    """
    path = write_once(spark, lambda: in_order(papers.select(*PUBLIC_COLUMNS), F.col("id")), os.path.join(root, "papers"))
    table = spark.read.parquet(path)
    spans = spark.read.parquet(write_once(spark, lambda: table.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min("id").alias("first"), F.max("id").alias("last")), os.path.join(root, "spans")))
    out = EpochLog(spark, os.path.join(root, "answers"), ANSWER)

    def handle(df: DataFrame, epoch: int) -> None:
        ids = df.select("paper_id").distinct()
        # One row per file of the table, as many as a scan of it lists on the driver.
        within = ids.join(F.broadcast(spans), F.col("paper_id").between(F.col("first"), F.col("last")))
        files = [os.path.join(path, r.file) for r in within.select("file").distinct().collect()]
        held = spark.read.parquet(*files) if files else table.where(F.lit(False))
        answers = df.join(held, F.col("paper_id") == F.col("id"), "left")
        values = [c for c in PUBLIC_COLUMNS if c != "id"]
        out.write(answers.select("request_id", "paper_id", F.col("id").isNotNull().alias("found"), *values), epoch)

    run_to_completion(requests, handle, os.path.join(root, "checkpoint"))
    return out
