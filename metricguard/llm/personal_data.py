"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Two sorts of patterns read each text once.  Strict ones, with their checks
(number ranges, digit counts, check digits), give the base spans.  Broad ones
propose everything that looks like one of the kinds, in overlapping spans:
numbers that run into each other, addresses written with "(at)" and so on.
Boosted trees, trained on proposals that the strict patterns settle either way,
score the rest by their form and surroundings; a threshold for each kind,
calibrated on settled proposals kept out of the training, selects those added.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricguard.llm.common import read, stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive repetition keeps the search linear in texts without white space.
STRICT = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
BROAD = (
    r"(?<![^\s<(\[,;:\"'])[^\s@<>(\[,;:\"']{1,64}+\s?(?:@|[(\[]at[)\]])\s?[^\s@<>()\[\],;:\"']{1,255}",
    r"(?<![0-9.])[0-9]{1,3}(?:[.,][0-9]{1,3}){3}(?![0-9])",
    r"(?<![0-9])[0-9]{4}[\x20.-]?[0-9]{4}[\x20.-]?[0-9]{4}[\x20.-]?[0-9]{1,7}(?![0-9])",
    r"(?<![0-9])(?:\+|00)?(?:[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
)
BYTE = r"^0*(?:[01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"
CUES = r"(?i)mail|e-mail|contact|phone|tel|call|fax|mobile|card|visa|credit|address|host|ip\b|server"
_AROUND = 24

#: The trees learn from at most so many settled proposals; the thresholds come from all that are kept out.
TRAINING_ROWS = 40_000
#: Share of a threshold's proposals that must be personal data.
PRECISION = 0.98


def _matches(number: int, pattern: str) -> Column:
    """All matches in a text, each with what lies between it and the one before."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.split("text", pattern, -1)
    return F.transform(found, lambda match, i: F.struct(
        F.lit(number).alias("pattern"), i.alias("number"), match.alias("match"),
        F.length(F.get(between, i)).alias("gap"), F.right(F.get(between, i), F.lit(_AROUND)).alias("before"),
        F.left(F.get(between, i + 1), F.lit(1)).alias("after")))


def _passes(kind: Column) -> Column:
    """Whether a strict match meets the checks of its kind."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    count = F.length(digits)
    return (F.when(kind == 0, True)
            .when(kind == 1, F.forall(F.split("match", r"\."), lambda part: part.rlike(BYTE)))
            .when(kind == 2, count.between(14, 19) & F.call_function("luhn_check", digits))
            .otherwise(count.between(10, 15)))


def _all_matches() -> Column:
    return F.concat(*[_matches(i, pattern) for i, pattern in enumerate(STRICT + BROAD)])


def candidates(rows: DataFrame) -> DataFrame:
    """``row``, ``pattern`` (strict ones, then broad ones), ``match``, ``start``, ``end``,
    ``before`` and ``after`` of every match of ``rows``, which has ``row`` and ``matches``."""
    found = rows.select("row", F.explode("matches").alias("m")).select("row", "m.*")
    so_far = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("row", "pattern").orderBy("number"))
    return found.select("row", "pattern", "match", "before", "after", so_far.alias("end"),
                        (so_far - F.length("match")).alias("start"))


def _features() -> dict[str, Column]:
    match, digits = F.col("match"), F.regexp_replace("match", "[^0-9]", "")
    length, count = F.length("match"), F.length(digits)
    return {
        **{f"is_{kind}": (F.col("kind") == i).cast("double") for i, kind in enumerate(KINDS)},
        "length": length, "digits": count, "letters": F.length(F.regexp_replace("match", r"\P{L}", "")),
        "separators": length - F.length(F.regexp_replace("match", r"[\x20().,-]", "")),
        "dots": length - F.length(F.regexp_replace("match", r"\.", "")),
        "plus": match.startswith("+").cast("double"), "at": match.contains("@").cast("double"),
        "checks": F.coalesce(F.call_function("luhn_check", digits), F.lit(False)).cast("double"),
        "in_range": F.forall(F.split("match", "[^0-9]+"), lambda part: part.rlike(BYTE)).cast("double"),
        "varied": F.size(F.array_distinct(F.split(digits, ""))),
        "apart": (F.col("before").rlike(r"(?:^|\s)$") & F.col("after").rlike(r"^(?:\s|[.,;]|$)")).cast("double"),
        "cue": F.col("before").rlike(CUES).cast("double"),
    }


def _settled(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Base spans, and the broad proposals that overlap none of their kind unless they
    equal it, with ``label`` 1 (a base span), 0 (a strict match that fails its checks)
    or null (for the trees to decide)."""
    strict = matches.where(F.col("pattern") < len(KINDS)).withColumn("kind", F.col("pattern"))
    strict = strict.withColumn("passes", _passes(F.col("kind")))
    broad = matches.where(F.col("pattern") >= len(KINDS)).withColumn("kind", F.col("pattern") - len(KINDS))
    # Neither the strict matches of a kind nor its proposals overlap among themselves, so
    # the nearest match before and after a proposal's start show what it overlaps.
    events = strict.unionByName(broad, allowMissingColumns=True)
    span = F.when(F.col("passes").isNotNull(), F.struct("start", "end", "passes"))
    order = (F.col("start"), F.col("passes").isNull())
    before = F.last(span, ignorenulls=True).over(Window.partitionBy("row", "kind").orderBy(*order))
    after = F.last(span, ignorenulls=True).over(Window.partitionBy("row", "kind").orderBy(*[c.desc() for c in order]))
    near = events.select("*", F.array_compact(F.array(before, after)).alias("near")).where("passes is null")
    same = F.filter("near", lambda s: (s["start"] == F.col("start")) & (s["end"] == F.col("end")))
    taken = F.exists("near", lambda s: s["passes"] & (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    labelled = near.withColumn("label", F.get(same, F.lit(0))["passes"].cast("double"))
    return strict.where("passes").select("row", "kind", "start", "end"), labelled.where(F.col("label").isNotNull() | ~taken)


def _train(proposals: DataFrame, names: list[str]) -> tuple[PipelineModel, list[float]] | None:
    """The trees and each kind's threshold; None if there is nothing to learn from."""
    known = proposals.where("label is not null")
    kept_out = F.pmod(F.xxhash64("match"), F.lit(4)) == 0
    by_hash = known.where(~kept_out).orderBy(F.xxhash64("match", "before", "row"), "start")
    training = stored(by_hash.limit(TRAINING_ROWS), "training")
    if training.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    assemble = VectorAssembler(inputCols=names, outputCol="features")
    trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1).fit(assemble.transform(training))
    model = PipelineModel([assemble, trees])
    scored = _scored(model, known.where(kept_out))
    counts = scored.groupBy("kind", F.floor(F.col("score") * 100).alias("percent")).agg(
        F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("percent")).collect()
    limits = []
    for kind in range(len(KINDS)):
        right, total, limit = 0.0, 0, 1.01
        for row in counts:
            if row["kind"] == kind:
                right, total = right + row["right"], total + row["all"]
                if right >= PRECISION * total and row["percent"] >= 50:
                    limit = row["percent"] / 100
        limits.append(limit)
    return model, limits


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` of every row: arrays of ``start``, ``kind``
    (number in KINDS) and ``end`` (exclusive), in code points and in this order.

    ``added`` holds what the trees select and the strict patterns miss; spans may
    overlap.  Null and empty texts have none.  Equal rows give equal results.
    Where proposals are all of one sort, as in an empty table, nothing is added."""
    rows = stored(documents.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                   _all_matches().alias("matches")), "matches")
    base, proposals = _settled(candidates(rows))
    features = _features()
    proposals = stored(proposals.select("row", "kind", "start", "end", "match", "before", "label",
                                        *[column.cast("double").alias(name) for name, column in features.items()]), "proposals")
    spans = base.withColumn("added", F.lit(False))
    trained = _train(proposals, list(features))
    if trained:
        model, limits = trained
        enough = F.col("score") >= F.get(F.array(*map(F.lit, limits)), F.col("kind"))
        more = _scored(model, proposals.where("label is null")).where(enough)
        spans = spans.unionByName(more.select("row", "kind", "start", "end", F.lit(True).alias("added")))
    span = F.struct("start", "kind", "end")
    found = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(~F.col("added"), span))).alias("base"),
        F.array_sort(F.collect_set(F.when(F.col("added"), span))).alias("added"))
    none = F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")
    return rows.select("doc_id", "row").join(found, "row", "left").select(
        "doc_id", F.coalesce("base", none).alias("base"),
        F.array_except(F.coalesce("added", none), F.coalesce("base", none)).alias("added"))


def _text(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data(read(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, i)) for i in range(len(KINDS))]
    counts = [(F.size("base") - others).cast("long").alias(f"n_{kind}") for others, kind in zip(counts, KINDS)]
    return found.select("doc_id", *counts, F.sha2(_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _text(F.array_sort(F.concat("base", "added"))).alias("spans"))
