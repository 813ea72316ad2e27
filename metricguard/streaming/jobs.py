"""Micro-batch handlers for the streaming jobs.

Each handler is called by ``foreachBatch`` with a batch of new source rows
and its batch id.  Records are read per partition in offset order, so a
record at or below a partition's high-water offset has been seen before
(a verbatim copy) and is skipped.  Skipped rows are counted beside the mark: more
than the copies a topic is known to hold mean that records came out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricguard.operators import archive as A
from metricguard.operators import replay as R
from metricguard.operators import rules as RU
from metricguard.operators import views as V
from metricguard.operators.decode import lenient_readings, quarantine_metrics, readings_and_rejects, valid_readings
from metricguard.operators.records import materialize
from metricguard.operators.reshape import alert_envelopes
from metricguard.operators.windows import window_end, window_start
from metricguard.schemas import ALERT_COLUMNS
from metricguard.streaming.state import BatchOutput, VersionedTable

MARKS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                      T.StructField("mark", T.LongType()), T.StructField("skipped", T.LongType())])
FILE_MARKS = T.StructType([T.StructField("file", T.StringType()), T.StructField("mark", T.LongType()),
                           T.StructField("skipped", T.LongType())])
CLOCK = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                      T.StructField("clock", T.TimestampType())])
WINDOW_KEYS = ["topic", "partition", "record_key", "window_start"]
OPEN_WINDOWS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("record_key", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("count", T.LongType()), T.StructField("sum", T.DoubleType()),
    T.StructField("min", T.DoubleType()), T.StructField("max", T.DoubleType()),
    T.StructField("any_nan", T.BooleanType())])


def _with_text(schema: T.StructType, names: tuple[str, ...]) -> T.StructType:
    return T.StructType([*schema.fields, *[T.StructField(name, T.StringType()) for name in names]])


def fresh_rows(batch: DataFrame, marks: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Rows beyond the high-water mark of their keys (``marks``: keys + mark).

    A topic has few partitions.  A shuffle by them would put all rows into as few tasks,
    so here and below the small table is sent to the rows, not the rows to it."""
    joined = batch.join(F.broadcast(marks), on=keys, how="left")
    return joined.where(F.col("mark").isNull() | (F.col(order) > F.col("mark"))).drop("mark", "skipped")


def advance_marks(marks: DataFrame, batch: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Marks after all rows of ``batch``, and how many rows were skipped so far."""
    seen = (batch.select(*keys, order).join(F.broadcast(marks.drop("skipped")), on=keys, how="left")
            .groupBy(*keys).agg(F.max(order).alias("new"), F.count_if(F.col(order) <= F.col("mark")).alias("skipped")))
    return (marks.unionByName(seen.withColumnRenamed("new", "mark"))
            .groupBy(*keys).agg(F.max("mark").alias("mark"), F.sum("skipped").alias("skipped")))


class TopicHandler:
    """Base for jobs over a topic stream: keeps high-water offsets per partition."""

    def __init__(self, work_dir: str):
        self.work_dir = work_dir.rstrip("/")
        self.marks = VersionedTable(f"{self.work_dir}/state/marks", MARKS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = self.marks.read(spark, batch_id)
        fresh = fresh_rows(batch, marks, ["topic", "partition"], "offset")
        self.process(spark, fresh, batch_id)
        self.marks.write(batch_id, advance_marks(marks, batch, ["topic", "partition"], "offset"))

    def skipped(self, spark: SparkSession) -> DataFrame:
        """Rows skipped as already seen, by topic and partition."""
        return self.marks.latest(spark).select("topic", "partition", "skipped")

    def process(self, spark: SparkSession, fresh: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


ALERTS = T.StructType([
    T.StructField("rule", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("record_key", T.StringType()), T.StructField("component_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("observed", T.DoubleType()), T.StructField("message", T.StringType())])
TIMED_ALERTS = T.StructType([*ALERTS.fields, T.StructField("alert_time", T.TimestampType())])
CLOSED_WINDOWS = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("record_key", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("count", T.LongType()), T.StructField("sum", T.DoubleType()),
    T.StructField("min", T.DoubleType()), T.StructField("max", T.DoubleType()),
    T.StructField("average", T.DoubleType())])


class WindowBranch:
    """Open-window state of one window size: closes windows once the
    partition's stream time passes end + grace, drops late readings.

    ``by`` names further columns that windows are kept apart by."""

    def __init__(self, work_dir: str, seconds: int, grace: int, by: tuple[str, ...] = ()):
        self.seconds, self.grace, self.by = seconds, grace, by
        self.keys = [*WINDOW_KEYS, *by]
        self.state = VersionedTable(f"{work_dir}/state/windows_{seconds}", _with_text(OPEN_WINDOWS, by))
        self.closed = BatchOutput(f"{work_dir}/out/windows_{seconds}")

    def _totals(self, readings: DataFrame) -> DataFrame:
        v = F.col("value")
        start = window_start(F.col("record_time"), self.seconds)
        return readings.withColumn("window_start", start).groupBy(*self.keys).agg(
            F.count(F.lit(1)).alias("count"), F.sum(v).alias("sum"),
            F.min(F.when(~F.isnan(v), v)).alias("min"), F.max(v).alias("max"),
            F.max(F.isnan(v)).alias("any_nan"))

    def _closes(self, clock: str):
        return F.coalesce(F.unix_micros("window_start") + F.lit((self.seconds + self.grace) * 1_000_000)
                          <= F.unix_micros(clock), F.lit(False))

    def begin(self, readings: DataFrame, clock: DataFrame, batch_id: int) -> None:
        """Start with the windows that ``readings`` leave open at ``clock``."""
        totals = self._totals(readings).join(F.broadcast(clock), on=["topic", "partition"])
        self.state.write(batch_id, totals.where(~self._closes("clock")))

    def step(self, spark, replayed: DataFrame, clock: DataFrame, batch_id: int) -> DataFrame:
        """Fold the batch's readings in; write and return the windows it closes."""
        partial = self._totals(replayed.where(~R.is_late(self.seconds, self.grace)))
        merged = (self.state.read(spark, batch_id).unionByName(partial)
                  .groupBy(*self.keys).agg(F.sum("count").alias("count"), F.sum("sum").alias("sum"),
                                           F.min("min").alias("min"), F.max("max").alias("max"),
                                           F.max("any_nan").alias("any_nan")))
        # Open and just-closed windows: small, and read twice below.
        merged = materialize(merged.join(F.broadcast(clock), on=["topic", "partition"], how="left")
                             .withColumn("_closed", self._closes("clock")))
        closes = F.col("_closed")
        self.state.write(batch_id, merged.where(~closes))
        emitted = merged.where(closes).select(
            "partition", "record_key", "window_start",
            window_end(F.col("window_start"), self.seconds).alias("window_end"), "count", "sum",
            F.when(F.col("any_nan"), F.lit(float("nan"))).otherwise(F.col("min")).alias("min"), "max",
            (F.col("sum") / F.col("count")).alias("average"), *self.by)
        self.closed.write(batch_id, emitted)
        return self.closed.read_batch(spark, batch_id, _with_text(CLOSED_WINDOWS, self.by))


class AlertingHandler(TopicHandler):
    """The alerting job: instant alerts, and window rules on closed windows of
    each branch (40 s with 15 s grace, 1 h with 1 s grace by default), each
    branch with its own grace but one stream time per partition.

    Records it cannot decode go to ``out/rejected``, each with the reason.
    ``alerts_topic`` names a folder that gets the alerts as keyed JSON records,
    for jobs that read the alerts topic."""

    #: Columns that windows are kept apart by, besides partition and record key.
    by: tuple[str, ...] = ()

    def __init__(self, work_dir: str, instant: bool = True, branches=((40, 15), (3600, 1)),
                 alerts_topic: str | None = None):
        super().__init__(work_dir)
        self.instant = instant
        self.clock = VersionedTable(f"{self.work_dir}/state/clock", CLOCK)
        self.branches = [WindowBranch(self.work_dir, s, g, self.by) for s, g in branches]
        self.alerts = BatchOutput(f"{self.work_dir}/out/alerts")
        self.rejected = BatchOutput(f"{self.work_dir}/out/rejected")
        self.topic = BatchOutput(alerts_topic) if alerts_topic else None

    def process(self, spark, fresh, batch_id):
        records = R.distinct_readings(readings_and_rejects(fresh, with_host="host" in self.by))
        self.rejected.write(batch_id, records.where("reason is not null").select(
            "topic", "partition", "offset", "payload", "reason"))
        readings = records.where("reason is null").drop("payload", "reason")
        outputs = []
        if self.instant:
            outputs.append(RU.instant_alerts(readings, extra=("record_time", *self.by))
                           .withColumnRenamed("record_time", "alert_time"))
        if self.branches:
            outputs += [found.withColumn("alert_time", F.col("window_end"))
                        for found in self._windows(spark, readings, batch_id)]
        if outputs:
            self.alerts.write(batch_id, RU.union_all(outputs).select(*ALERT_COLUMNS, "alert_time", *self.by))
            if self.topic:
                self.topic.write_once(batch_id, alert_envelopes(self.raised(spark, batch_id), batch_id))

    def raised(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The alerts of one batch, with ``alert_time``."""
        return self.alerts.read_batch(spark, batch_id, _with_text(TIMED_ALERTS, self.by))

    def begin_after(self, earlier: DataFrame, batch_id: int) -> None:
        """Start with the stream time and open windows that ``earlier`` records of the
        topic leave, without raising their alerts again.

        Readings of windows still open cannot have been late, so no replay is needed:
        a first pass finds each partition's stream time, a second one reads only the
        records recent enough for an open window."""
        spark = earlier.sparkSession
        keyed = valid_readings(earlier).where("record_key is not null")
        self.clock.write(batch_id, keyed.groupBy("topic", "partition").agg(F.max("record_time").alias("clock")))
        clock = self.clock.read(spark, batch_id + 1)
        span = max(branch.seconds + branch.grace for branch in self.branches)
        recent = earlier.join(F.broadcast(clock), ["topic", "partition"]).where(
            F.unix_micros("timestamp") > F.unix_micros("clock") - F.lit(span * 1_000_000))
        readings = materialize(valid_readings(recent.drop("clock"), with_host="host" in self.by)
                               .where("record_key is not null"))
        for branch in self.branches:
            branch.begin(readings, clock, batch_id)

    def _windows(self, spark, readings, batch_id) -> list[DataFrame]:
        carry = self.clock.read(spark, batch_id)
        replayed = materialize(
            R.replay(readings, distinct=True).join(F.broadcast(carry), on=["topic", "partition"], how="left")
            .withColumn("stream_time", F.greatest("stream_time", "clock")).drop("clock"))
        batch_clock = replayed.select("topic", "partition", F.col("final_time").alias("clock"))
        self.clock.write(batch_id, carry.unionByName(batch_clock)
                         .groupBy("topic", "partition").agg(F.max("clock").alias("clock")))
        clock = self.clock.read(spark, batch_id + 1)
        outputs = []
        for branch in self.branches:
            closed = branch.step(spark, replayed, clock, batch_id)
            if branch.seconds == RU.MEMORY_PRESSURE.window_seconds:
                outputs.append(RU.window_alerts(closed, RU.MEMORY_PRESSURE, extra=self.by))
            else:
                outputs.append(RU.evaluate_rules(closed, extra=self.by, with_order=False))
        return outputs

    def result(self, spark) -> DataFrame:
        return self.alerts.read(spark, ALERTS).select(*ALERT_COLUMNS)

    def closed_windows(self, spark, seconds: int) -> DataFrame:
        branch = next(b for b in self.branches if b.seconds == seconds)
        return branch.closed.read(spark, CLOSED_WINDOWS).select(*[f.name for f in CLOSED_WINDOWS.fields])


HOST_COUNTS = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("rule", T.StringType()),
    T.StructField("severity", T.StringType()), T.StructField("alerts", T.LongType()),
    T.StructField("first_window_or_record_time", T.TimestampType())])


class HostAlertsHandler(AlertingHandler):
    """The alerting job with windows of single hosts, keeping the number of alerts
    of each host and rule current.

    Lateness and closing follow the partition's stream time over all hosts, so a
    silent host's windows close as well."""

    by = ("host",)

    def __init__(self, work_dir: str):
        super().__init__(work_dir)
        self.counts = VersionedTable(f"{self.work_dir}/state/host_counts", HOST_COUNTS)

    def process(self, spark, fresh, batch_id):
        super().process(spark, fresh, batch_id)
        new = self.raised(spark, batch_id).select(
            "host", "rule", "severity", F.lit(1).cast("long").alias("alerts"),
            F.coalesce("window_start", "alert_time").alias("first_window_or_record_time"))
        self.counts.write(batch_id, self.counts.read(spark, batch_id).unionByName(new)
                          .groupBy("host", "rule", "severity").agg(
                              F.sum("alerts").alias("alerts"),
                              F.min("first_window_or_record_time").alias("first_window_or_record_time")))

    def alerts_by_host(self, spark: SparkSession) -> DataFrame:
        return self.counts.latest(spark)


QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("record_key", T.StringType()),
    T.StructField("component_id", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("event_time", T.DoubleType()), T.StructField("record_time", T.TimestampType())])


class QuarantineHandler(TopicHandler):
    """Decoded readings to one output, rejected records (with reason) to another."""

    def __init__(self, work_dir: str):
        super().__init__(work_dir)
        self.readings = BatchOutput(f"{self.work_dir}/out/readings")
        self.quarantine = BatchOutput(f"{self.work_dir}/out/quarantine")

    def process(self, spark, fresh, batch_id):
        rows = quarantine_metrics(fresh).persist()
        try:
            self.readings.write(batch_id, rows.where(F.col("status") == "valid"))
            self.quarantine.write(batch_id, rows.where(F.col("status") == "rejected"))
        finally:
            rows.unpersist()

    def result(self, spark) -> DataFrame:
        cols = [f.name for f in QUARANTINE.fields]
        return (self.readings.read(spark, QUARANTINE).select(*cols)
                .unionByName(self.quarantine.read(spark, QUARANTINE).select(*cols)))


ARCHIVED = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType()))])


class ArchiveHandler(TopicHandler):
    """Archive each alert once (timestamp removed, source added) and append
    its text line; quarantine records that are not JSON objects."""

    def __init__(self, work_dir: str, source: str = A.DEFAULT_SOURCE):
        super().__init__(work_dir)
        self.source = source
        self.archived = BatchOutput(f"{self.work_dir}/out/archived")
        self.quarantine = BatchOutput(f"{self.work_dir}/out/quarantine")
        self.lines = f"{self.work_dir}/out/lines"

    def process(self, spark, fresh, batch_id):
        archived, quarantine = A.archive_alerts(fresh, self.source, with_key=True)
        self.archived.write(batch_id, archived)
        self.quarantine.write(batch_id, quarantine)
        written = self.archived.read_batch(spark, batch_id, ARCHIVED)
        A.archive_text_lines(written).select("line").write.mode("overwrite").text(
            f"{self.lines}/batch={batch_id}")

    def result(self, spark) -> DataFrame:
        return self.archived.read(spark, ARCHIVED).select("partition", "offset", "fields")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """The archived alerts with the key of their topic record, one row each."""
        return self.archived.read(spark, ARCHIVED).select(
            "record_key", *[F.col("fields")[name].alias(name) for name in A.ARCHIVED_NAMES])


LINES = T.StructType([T.StructField("file", T.StringType()), T.StructField("pos", T.LongType()),
                      T.StructField("line", T.StringType())])
RANKED_LINES = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("file", T.StringType()),
                             T.StructField("pos", T.LongType()), T.StructField("line", T.StringType())])


class ArchiveLinesHandler:
    """Follow archive files: deliver each appended line once, and keep the n
    newest non-blank lines (a small state table, merged batch by batch)."""

    def __init__(self, work_dir: str, n: int = 15):
        self.work_dir, self.n = work_dir.rstrip("/"), n
        self.marks = VersionedTable(f"{self.work_dir}/state/file_marks", FILE_MARKS)
        self.recent = VersionedTable(f"{self.work_dir}/state/recent", RANKED_LINES)
        self.delivered = BatchOutput(f"{self.work_dir}/out/lines")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = self.marks.read(spark, batch_id)
        fresh = fresh_rows(batch, marks, ["file"], "pos").dropDuplicates(["file", "pos"]).persist()
        try:
            self.delivered.write(batch_id, fresh.select("file", "pos", "line"))
            candidates = (self.recent.read(spark, batch_id).drop("rank")
                          .unionByName(A.clean_alert_lines(fresh)))
            self.recent.write(batch_id, A.recent_alerts(candidates, self.n))
            self.marks.write(batch_id, advance_marks(marks, batch, ["file"], "pos"))
        finally:
            fresh.unpersist()

    def lines(self, spark) -> DataFrame:
        return self.delivered.read(spark, LINES).select("file", "pos", "line")

    def newest(self, spark) -> DataFrame:
        return self.recent.latest(spark)


LATEST = T.StructType([T.StructField("component_id", T.StringType()), T.StructField("offset", T.LongType()),
                       T.StructField("partition", T.IntegerType()), T.StructField("value", T.DoubleType())])
SAMPLES = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("partition", T.IntegerType()),
                        T.StructField("offset", T.LongType()), T.StructField("value", T.DoubleType())])
COUNTS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                       T.StructField("messages", T.LongType()), T.StructField("first", T.TimestampType()),
                       T.StructField("last", T.TimestampType())])


def _newest_per_component(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("offset", "partition", "value"), F.struct("offset", "partition"))
    return (rows.groupBy("component_id").agg(last.alias("l"))
            .select("component_id", "l.offset", "l.partition", "l.value"))


class DashboardHandler(TopicHandler):
    """Live dashboard state, of those ``views`` that are asked for: latest RAM / DISK
    (upserted per component), the last n CPU_TOTAL samples (never more than n kept)
    and the message counts with first and last record time per partition."""

    def __init__(self, work_dir: str, n: int = 60, views: tuple[str, ...] = ("latest", "samples", "counts")):
        super().__init__(work_dir)
        self.n, self.views = n, views
        self.latest = VersionedTable(f"{self.work_dir}/state/latest", LATEST)
        self.samples = VersionedTable(f"{self.work_dir}/state/samples", SAMPLES)
        self.counts = VersionedTable(f"{self.work_dir}/state/counts", COUNTS)

    def process(self, spark, fresh, batch_id):
        if "counts" in self.views:
            self._count(spark, fresh, batch_id)
        keep = [step for view, step in (("latest", self._keep_latest), ("samples", self._keep_samples))
                if view in self.views]
        lenient = lenient_readings(fresh)
        if len(keep) > 1:
            lenient.persist()
        try:
            for step in keep:
                step(spark, lenient, batch_id)
        finally:
            lenient.unpersist()

    def _keep_latest(self, spark, lenient, batch_id):
        gauges = lenient.where(F.col("component_id").isin("RAM", "DISK"))
        self.latest.write(batch_id, _newest_per_component(
            self.latest.read(spark, batch_id).unionByName(_newest_per_component(gauges))))

    def _keep_samples(self, spark, lenient, batch_id):
        batch_recent = V.recent_samples(lenient, self.n).select("partition", "offset", "value")
        kept = (self.samples.read(spark, batch_id).drop("position").unionByName(batch_recent)
                .withColumn("component_id", F.lit("CPU_TOTAL")))
        self.samples.write(batch_id, V.recent_samples(kept, self.n))

    def _count(self, spark, fresh, batch_id):
        positions = fresh.groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("ts"))
        batch_counts = positions.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first"), F.max("ts").alias("last"))
        self.counts.write(batch_id, self.counts.read(spark, batch_id).unionByName(batch_counts)
                          .groupBy("topic", "partition")
                          .agg(F.sum("messages").alias("messages"), F.min("first").alias("first"),
                               F.max("last").alias("last")))

    def latest_values(self, spark) -> DataFrame:
        rows = self.latest.latest(spark)
        pick = [F.coalesce(F.max(F.when(F.col("component_id") == c, F.struct("value"))),
                           F.struct(F.lit(0.0).alias("value")))["value"].alias(c.lower())
                for c in ("RAM", "DISK")]
        return rows.agg(*pick)

    def recent_samples(self, spark) -> DataFrame:
        return self.samples.latest(spark).select("position", "partition", "offset", "value")

    def throughput(self, spark) -> DataFrame:
        agg = self.counts.latest(spark).agg(
            F.coalesce(F.sum("messages"), F.lit(0)).cast("long").alias("messages"),
            F.min("first").alias("_start"), F.max("last").alias("_now"))
        return V.rate_columns(agg)
