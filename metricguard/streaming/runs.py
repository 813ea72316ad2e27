"""Starting the streaming jobs, and running them to completion over a tables folder.

``start(...)`` launches a job on any streaming DataFrame of the right shape
(a topic dump folder, or Spark's Kafka source) with a checkpoint under
``work_dir``; restarting with the same ``work_dir`` resumes it.  The
functions of (spark, tables_dir) run a job over the whole table as a stream
(``availableNow``) and return its final result, as a check that the stream
agrees with the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricguard.operators.positions import group_positions
from metricguard.plans.positions import ALERTING_GROUP, METRICS_TOPIC
from metricguard.session import last_duplicate_key_wins, work_folder
from metricguard.sources.tables import read_table, table_path
from metricguard.streaming import jobs
from metricguard.streaming.catch_up import CatchUp
from metricguard.streaming.history import MetricHistory
from metricguard.streaming.sources import read_archive_files, read_topic_files

STOP_TIMEOUT_SECONDS = 30
STOP_TIMEOUT_CONF = "spark.sql.streaming.stopTimeout"


def start(stream: DataFrame, handler, work_dir: str, trigger: str | None = "available_now") -> StreamingQuery:
    """Run ``handler`` on each micro-batch of ``stream``.

    ``trigger`` is 'available_now' (process what is there, then stop), a
    processing-time interval such as '10 seconds', or None (as fast as data
    comes)."""
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint"))
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def stop(query: StreamingQuery, timeout_seconds: int = STOP_TIMEOUT_SECONDS) -> None:
    """Stop a running job.  If the batch in flight does not end within
    ``timeout_seconds``, Spark raises an error; the batch is repeated after a restart."""
    settings = SparkSession.active().conf
    before = settings.get(STOP_TIMEOUT_CONF)
    settings.set(STOP_TIMEOUT_CONF, f"{timeout_seconds}s")
    try:
        query.stop()
    finally:
        settings.set(STOP_TIMEOUT_CONF, before)


def run_to_end(stream: DataFrame, handler, work_dir: str) -> None:
    spark = stream.sparkSession
    with last_duplicate_key_wins(spark):
        query = start(stream, handler, work_dir)
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _metrics(spark, tables_dir, max_files=None):
    return read_topic_files(spark, table_path(tables_dir, "metric_log"), max_files)


def _alerts_topic(spark, tables_dir, max_files=None):
    return read_topic_files(spark, table_path(tables_dir, "alert_log"), max_files)


def _archive(spark, tables_dir, max_files=None):
    return read_archive_files(spark, table_path(tables_dir, "archive_lines"), max_files)


def run_alerting(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The alerting job as a stream; its final alerts equal the batch job's."""
    work_dir = work_dir or work_folder(spark, "alerting")
    handler = jobs.AlertingHandler(work_dir)
    run_to_end(_metrics(spark, tables_dir), handler, work_dir)
    return handler.result(spark)


def alerting_catch_up(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """One run of the alerting job over the records since its saved positions, per partition.

    The first run in ``work_dir`` begins at the positions the alerting group has
    committed, later ones where the last run ended."""
    positions = group_positions(read_table(spark, tables_dir, "offset_commits"), ALERTING_GROUP, METRICS_TOPIC)
    log = read_table(spark, tables_dir, "metric_log").where(F.col("topic") == METRICS_TOPIC)
    return CatchUp(work_dir or work_folder(spark, "catch-up")).run(log, positions)


def metric_history_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The hourly history per host and component after adding the records that are new to it."""
    history = MetricHistory(work_dir or work_folder(spark, "metric-history"))
    history.run(read_table(spark, tables_dir, "metric_log"))
    return history.history(spark)


def stream_alerts_by_host(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alerts per sending host and rule, kept current while the alerting job runs."""
    work_dir = work_dir or work_folder(spark, "alerts-by-host")
    handler = jobs.HostAlertsHandler(work_dir)
    run_to_end(_metrics(spark, tables_dir), handler, work_dir)
    return handler.alerts_by_host(spark)


def stream_metrics_to_archive(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The whole chain as two streams: metrics to the alerts topic, and that topic to the archive.

    Each stream has its own folder and progress; either may stop and start again alone."""
    work_dir = work_dir or work_folder(spark, "metrics-to-archive")
    topic = f"{work_dir}/alerts-topic"
    run_to_end(_metrics(spark, tables_dir), jobs.AlertingHandler(f"{work_dir}/alerting", alerts_topic=topic),
               f"{work_dir}/alerting")
    archiver = jobs.ArchiveHandler(f"{work_dir}/archive")
    run_to_end(read_topic_files(spark, topic), archiver, f"{work_dir}/archive")
    return archiver.alerts(spark)


def stream_instant_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Capacity alerts as readings arrive."""
    work_dir = work_dir or work_folder(spark, "instant-alerts")
    handler = jobs.AlertingHandler(work_dir, instant=True, branches=())
    run_to_end(_metrics(spark, tables_dir), handler, work_dir)
    return handler.result(spark)


def stream_hourly_memory(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly RAM pressure alerts, each hour closed one second after it ends."""
    work_dir = work_dir or work_folder(spark, "hourly-memory")
    handler = jobs.AlertingHandler(work_dir, instant=False, branches=((3600, 1),))
    run_to_end(_metrics(spark, tables_dir), handler, work_dir)
    return handler.result(spark)


def stream_window_stats(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """40-second window statistics emitted once per window after it closes."""
    work_dir = work_dir or work_folder(spark, "window-stats")
    handler = jobs.AlertingHandler(work_dir, instant=False, branches=((40, 15),))
    run_to_end(_metrics(spark, tables_dir), handler, work_dir)
    return handler.closed_windows(spark, 40)


def stream_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decoded readings and quarantined records, written as the stream arrives."""
    work_dir = work_dir or work_folder(spark, "quarantine")
    handler = jobs.QuarantineHandler(work_dir)
    run_to_end(_metrics(spark, tables_dir), handler, work_dir)
    return handler.result(spark)


def stream_archive_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alerts archived continuously, one line each."""
    work_dir = work_dir or work_folder(spark, "archive")
    handler = jobs.ArchiveHandler(work_dir)
    run_to_end(_alerts_topic(spark, tables_dir), handler, work_dir)
    return handler.result(spark)


def _lines_job(spark, tables_dir, work_dir, purpose):
    work_dir = work_dir or work_folder(spark, purpose)
    handler = jobs.ArchiveLinesHandler(work_dir)
    run_to_end(_archive(spark, tables_dir), handler, work_dir)
    return handler


def stream_tail_archive(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every archive line delivered once."""
    return _lines_job(spark, tables_dir, work_dir, "tail-archive").lines(spark)


def stream_recent_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The 15 newest archive lines, kept current."""
    return _lines_job(spark, tables_dir, work_dir, "recent-alerts").newest(spark)


def _dashboard(spark, tables_dir, work_dir, purpose, view):
    work_dir = work_dir or work_folder(spark, purpose)
    handler = jobs.DashboardHandler(work_dir, views=(view,))
    run_to_end(_metrics(spark, tables_dir), handler, work_dir)
    return handler


def stream_latest_values(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Latest RAM and DISK values, upserted as records stream in."""
    return _dashboard(spark, tables_dir, work_dir, "latest-values", "latest").latest_values(spark)


def stream_message_count(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running message count and mean throughput."""
    return _dashboard(spark, tables_dir, work_dir, "message-count", "counts").throughput(spark)


def stream_recent_samples(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The last 60 CPU_TOTAL readings, kept current."""
    return _dashboard(spark, tables_dir, work_dir, "recent-samples", "samples").recent_samples(spark)
