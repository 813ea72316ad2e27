"""Alert rules: instant capacity, windowed CPU and core rules, hourly memory.

Rules are data: a name, a severity, a component test, the statistic tested,
a threshold (fires when strictly greater; a NaN statistic never fires) and a
message template.  Every alert has the same columns (``ALERT_COLUMNS``);
per-reading alerts carry their record position, window alerts their window (and
its topic partition, if windows are kept apart by partition).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricguard.functions.components import CPU_TOTAL, DISK, RAM, is_core
from metricguard.operators.windows import stats_aggregates
from metricguard.schemas import ALERT_COLUMNS


def _num(c: str) -> Column:
    return F.col(c).cast("string")


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    matches: Callable[[Column], Column]
    statistic: str          # 'value' (per reading), 'average' or 'range' (per window)
    threshold: float
    window_seconds: int     # 0 for per-reading rules
    message: Callable[[Column], Column]

    def observed(self) -> Column:
        if self.statistic == "range":
            return F.col("max") - F.col("min")
        return F.col(self.statistic)

    def fires(self, component: Column) -> Column:
        stat = self.observed()
        return self.matches(component) & ~F.isnan(stat) & (stat > F.lit(self.threshold))


# Default rules, in the order window rules are tested.
CAPACITY_INSTANT = Rule(
    "capacity_instant", "CRITICAL", lambda c: c.isin(DISK, RAM), "value", 95.0, 0,
    lambda c: F.concat(F.lit("Immediate capacity alert: "), c, F.lit(" at "), _num("value"), F.lit("%")))
CPU_OVERLOAD = Rule(
    "cpu_overload", "CRITICAL", lambda c: c == F.lit(CPU_TOTAL), "average", 85.0, 40,
    lambda c: F.concat(F.lit("Sustained CPU overload: "), c, F.lit(" averaged "), _num("average"),
                       F.lit("% over the window")))
CORE_SATURATION = Rule(
    "core_saturation", "WARNING", is_core, "average", 90.0, 40,
    lambda c: F.concat(F.lit("Core "), c, F.lit(" saturated: average "), _num("average"),
                       F.lit("%")))
CORE_FLAPPING = Rule(
    "core_flapping", "WARNING", is_core, "range", 80.0, 40,
    lambda c: F.concat(F.lit("Core "), c, F.lit(" unstable: swings between "), _num("min"),
                       F.lit("% and "), _num("max"), F.lit("%")))
MEMORY_PRESSURE = Rule(
    "memory_pressure", "WARNING", lambda c: c == F.lit(RAM), "average", 80.0, 3600,
    lambda c: F.concat(F.lit("Possible memory leak: "), c, F.lit(" hourly average "),
                       _num("average"), F.lit("%")))

WINDOW_RULES_40S = (CPU_OVERLOAD, CORE_SATURATION, CORE_FLAPPING)
DEFAULT_RULES = (CAPACITY_INSTANT, CPU_OVERLOAD, CORE_SATURATION, CORE_FLAPPING, MEMORY_PRESSURE)


def _alert(rule: Rule, component: Column, observed: Column, *, partition=None, offset=None,
           record_key: Column | None = None, window: bool = True) -> list[Column]:
    null_ts = F.lit(None).cast("timestamp")
    return [
        F.lit(rule.name).alias("rule"),
        F.lit(rule.severity).alias("severity"),
        (partition if partition is not None else F.lit(None).cast("int")).alias("partition"),
        (offset if offset is not None else F.lit(None).cast("bigint")).alias("offset"),
        (record_key if record_key is not None else component).alias("record_key"),
        component.alias("component_id"),
        (F.col("window_start") if window else null_ts).alias("window_start"),
        (F.col("window_end") if window else null_ts).alias("window_end"),
        observed.cast("double").alias("observed"),
        rule.message(component).alias("message"),
    ]


def instant_alerts(decoded: DataFrame, rule: Rule = CAPACITY_INSTANT,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Per-reading alerts; the payload component is tested, the record key kept."""
    comp = F.col("component_id")
    return decoded.where(rule.fires(comp)).select(
        *_alert(rule, comp, F.col("value"), partition=F.col("partition"), offset=F.col("offset"),
                record_key=F.col("record_key"), window=False),
        *extra)


def _partition(stats: DataFrame) -> Column | None:
    """The topic partition of windows that have their own, as closed windows do."""
    return F.col("partition") if "partition" in stats.columns else None


def window_alerts(stats: DataFrame, rule: Rule, extra: tuple[str, ...] = ()) -> DataFrame:
    """Alerts of one window rule; the window's record key is the component.

    Windows of single topic partitions give alerts with that partition."""
    key = F.col("record_key")
    return stats.where(rule.fires(key)).select(
        *_alert(rule, key, rule.observed(), partition=_partition(stats)), *extra)


def evaluate_rules(stats: DataFrame, rules: tuple[Rule, ...] = WINDOW_RULES_40S,
                   extra: tuple[str, ...] = (), with_order: bool = True) -> DataFrame:
    """Test each window against all rules in one pass; one row per match.

    The matches of a window are gathered in an array and exploded, so two rules
    on one window give two rows, in rule order.  Windows of single topic partitions
    give alerts with that partition.
    """
    key = F.col("record_key")
    candidates = []
    for order, rule in enumerate(rules, start=1):
        fields = _alert(rule, key, rule.observed(), partition=_partition(stats)) + [F.lit(order).alias("rule_order")]
        candidates.append(F.when(rule.fires(key), F.struct(*fields)))
    exploded = stats.select(*extra, F.explode(F.array_compact(F.array(*candidates))).alias("a"))
    cols = [f"a.{c}" for c in ALERT_COLUMNS] + (["a.rule_order"] if with_order else [])
    return exploded.select(*cols, *extra)


def _rule_array(rules: DataFrame) -> Column:
    """All rows of a rule table as one array, to test readings and windows against."""
    return rules.agg(F.collect_list(F.struct(
        "rule_name", "severity", F.split("components", ",").alias("names"), "component_prefix", "component_except",
        "statistic", "threshold", F.col("window_seconds").cast("long").alias("seconds")))).scalar()


def _covers(rule: Column, component: Column, seconds: Column) -> Column:
    by_prefix = F.startswith(component, rule["component_prefix"]) & ~component.eqNullSafe(rule["component_except"])
    named = F.coalesce(F.array_contains(rule["names"], component), F.lit(False)) | F.coalesce(by_prefix, F.lit(False))
    return (rule["seconds"] == seconds) & named


def _rule_windows(readings: DataFrame, array: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Statistics of windows of every size in the rules; ``start`` is in microseconds."""
    sizes = F.filter(F.array_distinct(F.transform(F.col("rules"), lambda rule: rule["seconds"])), lambda size: size > 0)
    length, micros = F.col("seconds") * 1_000_000, F.unix_micros("record_time")
    stats = (readings.where("record_key is not null").withColumn("rules", array)
             .select(*by, "record_key", "record_time", "value", F.explode(sizes).alias("seconds"))
             .groupBy(*by, "record_key", "seconds", (micros - F.pmod(micros, length)).alias("start")).agg(*stats_aggregates()))
    return stats.withColumn("average", F.col("sum") / F.col("count"))


def evaluate_rule_table(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts of all enabled rows of a rule table, however many there are.

    The rules travel as one array: each reading joins one window for every window
    size in it, and each reading or window is tested against all its rules."""
    array = _rule_array(rules.where("enabled"))

    def alerts(rows: DataFrame, component: Column, seconds: Column, observed, position: list[Column]) -> DataFrame:
        matching = F.filter(F.col("rules"), lambda rule: _covers(rule, component, seconds) & ~F.isnan(observed(rule))
                            & (observed(rule) > rule["threshold"]))
        found = rows.withColumn("rules", array).withColumn("rule", F.explode(matching))
        value, rule = observed(F.col("rule")), F.col("rule")
        message = F.concat(rule["rule_name"], F.lit(": "), component, F.lit(" "), rule["statistic"], F.lit(" "), value.cast("string"))
        return found.select(rule["rule_name"].alias("rule"), rule["severity"].alias("severity"), *position,
                            value.cast("double").alias("observed"), message.alias("message")).select(*ALERT_COLUMNS)

    no_time = F.lit(None).cast("timestamp")
    instant = alerts(readings, F.col("component_id"), F.lit(0), lambda _rule: F.col("value"), [
        F.col("partition"), F.col("offset"), F.col("record_key"), F.col("component_id"),
        no_time.alias("window_start"), no_time.alias("window_end")])
    windows = alerts(
        _rule_windows(readings, array), F.col("record_key"), F.col("seconds"),
        lambda rule: F.when(rule["statistic"] == "range", F.col("max") - F.col("min")).otherwise(F.col("average")), [
            F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"), F.col("record_key"),
            F.col("record_key").alias("component_id"), F.timestamp_micros("start").alias("window_start"),
            F.timestamp_micros(F.col("start") + F.col("seconds") * 1_000_000).alias("window_end")])
    return instant.unionByName(windows)


def threshold_curve(readings: DataFrame, rules: DataFrame, highest: int = 100) -> DataFrame:
    """Alerts that each rule would raise, and on how many hosts, at every whole threshold
    from 0 to ``highest``, with windows grouped by host.

    A statistic counts for every threshold up to the largest it exceeds, so readings and
    windows are first counted by that one.  Only these counts meet the rules."""
    array = _rule_array(rules)
    # An excess under a millionth is rounding.
    exceeded = F.least(F.floor(F.col("observed") - F.lit(0.000001)), F.lit(highest)).cast("int")

    def counted(rows: DataFrame) -> DataFrame:
        return (rows.where(~F.isnan("observed")).groupBy("host", "component", "seconds", "ranged", exceeded.alias("threshold"))
                .agg(F.count(F.lit(1)).alias("alerts")).where("threshold >= 0"))

    instant = counted(readings.select("host", F.col("component_id").alias("component"), F.lit(0).cast("long").alias("seconds"),
                                      F.lit(None).cast("boolean").alias("ranged"), F.col("value").alias("observed")))
    statistics = F.array(F.struct(F.lit(True).alias("ranged"), (F.col("max") - F.col("min")).alias("observed")),
                         F.struct(F.lit(False).alias("ranged"), F.col("average").alias("observed")))
    windows = counted(_rule_windows(readings, array, by=("host",)).select(
        "host", F.col("record_key").alias("component"), "seconds", F.inline(statistics)))

    def tests(rule: Column) -> Column:
        ranged = F.coalesce(rule["statistic"] == "range", F.lit(False))
        return _covers(rule, F.col("component"), F.col("seconds")) & (F.col("ranged").isNull() | (F.col("ranged") == ranged))

    matched = (instant.unionByName(windows).withColumn("rules", array)
               .select("host", "threshold", "alerts", F.explode(F.filter("rules", tests)).alias("r"))
               .groupBy(F.col("r.rule_name").alias("rule"), "host", "threshold").agg(F.sum("alerts").alias("alerts")))
    hosts = matched.groupBy("rule", "host").agg(F.max("threshold").alias("threshold")).select(
        "rule", "threshold", F.lit(0).cast("long").alias("alerts"), F.lit(1).alias("hosts"))
    every = rules.select(F.col("rule_name").alias("rule"), F.explode(F.sequence(F.lit(0), F.lit(highest))).alias("threshold"),
                         F.lit(0).cast("long").alias("alerts"), F.lit(0).alias("hosts"))
    steps = union_all([every, hosts, matched.select("rule", "threshold", "alerts", F.lit(0).alias("hosts"))]) \
        .groupBy("rule", "threshold").agg(F.sum("alerts").alias("alerts"), F.sum("hosts").alias("hosts"))
    from_here_up = Window.partitionBy("rule").orderBy(F.desc("threshold"))
    return steps.select("rule", "threshold", F.sum("alerts").over(from_here_up).alias("alerts"),
                        F.sum("hosts").over(from_here_up).alias("hosts"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
