"""The log of ingest runs: folding run events into it, and queries over it.

A run starts as 'running' and ends 'completed' (with counts) or 'failed'. Run events
are appended by ingest workers and may arrive late, out of order or twice. The log
is a pure function of the base log and the set of events, so it can be rebuilt or
updated incrementally with the same result. Each run folds independently, planned as
one small aggregation per run id instead of a sequential replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.config import INGEST_DEADLINE_MINUTES, as_of_literal
from folio.schema import SYNC_LOG, SYNC_LOG_COLUMNS


def _typed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SYNC_LOG.fields])


def run_states(events: DataFrame) -> DataFrame:
    """What the events of each run come to: its first start, last outcome and last completion.

    These say all that the log needs, and can be kept up as events arrive, in any order and
    however often: no event has to be read again.
    """
    order = F.struct(F.col("event_time").alias("t"), F.col("event_id").alias("e"))
    counts = F.struct(
        F.coalesce(F.col("papers_fetched"), F.lit(0)).alias("f"),
        F.coalesce(F.col("papers_new"), F.lit(0)).alias("n"),
        F.coalesce(F.col("papers_updated"), F.lit(0)).alias("u"),
    )
    start, outcome, complete = (F.col("kind").isin(*kinds) for kinds in (["start"], ["complete", "fail"], ["complete"]))
    return events.groupBy(F.col("run_id").alias("id")).agg(
        F.min(F.when(start, F.struct(order.alias("o"), F.coalesce(F.col("query"), F.lit("")).alias("q")))).alias("_start"),
        F.max(F.when(outcome, F.struct(order.alias("o"), F.col("kind").alias("k")))).alias("_last"),
        F.max(F.when(complete, F.struct(order.alias("o"), counts.alias("c")))).alias("_done"),
    )


def apply_states(base: DataFrame, states: DataFrame) -> DataFrame:
    """The base log with the runs of ``states`` brought up to date, and those that started since.

    An outcome counts if its run is in the base log, or started before it.
    """
    runs = _typed(base).withColumn("_logged", F.lit(True)).join(states, "id", "full").where("_logged or _start is not null")
    logged = F.col("_logged").isNotNull()
    last, done = (F.when(F.col("id").isNotNull() & (logged | (F.col(c)["o"] > F.col("_start.o"))), F.col(c)) for c in ("_last", "_done"))
    runs = runs.withColumn("_last", last).withColumn("_done", done)
    ended = F.when(F.col("_last.k") == "complete", "completed").when(F.col("_last").isNotNull(), "failed")

    def count(field: str, column: str):
        return F.coalesce(F.col("_done.c")[field], F.when(logged, F.col(column)).otherwise(0)).alias(column)

    return _typed(runs.select(
        "id", F.when(logged, F.col("query")).otherwise(F.col("_start.q")).alias("query"),
        count("f", "papers_fetched"), count("n", "papers_new"), count("u", "papers_updated"),
        F.when(logged, F.col("started_at")).otherwise(F.col("_start.o.t")).alias("started_at"),
        F.when(F.col("_last").isNotNull(), F.col("_last.o.t")).otherwise(F.col("completed_at")).alias("completed_at"),
        F.coalesce(ended, F.when(logged, F.col("status")).otherwise("running")).alias("status"),
    ))


def fold_events(base: DataFrame, events: DataFrame) -> DataFrame:
    """Apply run events to the base log, in order of event time then event id.

    Identical events count once. A start creates a running row when the run does not
    exist yet (query '' when missing, zero counts); a complete sets counts (NULL as 0),
    completed_at and status; a fail sets completed_at and status and keeps counts.
    An outcome before its run exists has no effect; events of unknown runs change nothing.
    """
    return apply_states(base, run_states(events))


def latest_sync(log: DataFrame) -> DataFrame:
    """The completed run with the greatest completed_at (ties: smallest id); empty when none."""
    done = log.where(F.col("status") == "completed")
    return done.orderBy(F.desc_nulls_last("completed_at"), F.asc("id")).limit(1).select(*SYNC_LOG_COLUMNS)


def sync_history(log: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` runs of any status, newest start first (ties by id), ranked 1..n."""
    top = log.orderBy(F.desc("started_at"), F.asc("id")).limit(int(n))
    w = Window.orderBy(F.desc("started_at"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *SYNC_LOG_COLUMNS)


def sync_run_summary(log: DataFrame) -> DataFrame:
    """Per query: runs by status and papers brought by completed runs."""
    done = F.col("status") == "completed"

    def done_sum(c):
        return F.coalesce(F.sum(F.when(done, F.col(c))), F.lit(0)).cast("bigint").alias(c)

    return log.groupBy("query").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(done).alias("completed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "running").alias("running"),
        done_sum("papers_fetched"),
        done_sum("papers_new"),
        done_sum("papers_updated"),
        F.max("started_at").alias("last_started_at"),
    )


def stuck_runs(log: DataFrame, as_of=None, deadline_minutes: int = INGEST_DEADLINE_MINUTES) -> DataFrame:
    """Runs still marked running although they started before as_of minus the deadline."""
    now = as_of_literal(as_of)
    late = log.where(
        (F.col("status") == "running")
        & (F.col("started_at") < now - F.make_interval(mins=F.lit(int(deadline_minutes))))
    )
    minutes = F.floor((F.unix_micros(now) - F.unix_micros(F.col("started_at"))) / F.lit(60_000_000))
    return late.select("id", "query", "started_at", minutes.cast("bigint").alias("running_minutes"))


def papers_since_last_sync(papers: DataFrame, log: DataFrame) -> DataFrame:
    """Papers first inserted after the latest completed run started."""
    ref = latest_sync(log).select(F.col("started_at").alias("_ref"))
    return papers.join(F.broadcast(ref), F.col("created_at") > F.col("_ref")).select(
        "id", "title", "created_at", "updated_at"
    )
