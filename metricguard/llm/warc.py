"""Web archives (WARC 1.0): writing pages as records and reading records back in parallel.

Splits of an archive begin anywhere, so a reader cuts the bytes wherever a
record may begin, at ``WARC/1.0``, which payloads may contain too.  Every cut
names its successor by the length in its header.  Records are those cuts that
the first one of the file leads to, found by following runs of cuts and then
doubling the jumps between runs; all others are text inside a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricguard.llm.common import prepare, read, stored
from metricguard.session import work_folder

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CHUNK = ["file", "block", "number"]


def sha1_base32(payload: Column) -> Column:
    digits = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``), one
    archive for each partition.

    Of pages with equal payloads, that of the smallest number is a response and
    the others revisit it.  A number may be repeated: its rows with other payloads are
    pages of their own.  Pages without a number are responses under an id of their own.  A null payload is an empty one; a null ``url`` gives a
    record without a target.  ``date`` is the time of the crawl, as in
    ``2026-01-31T12:00:00Z``."""
    prepare(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", sha1_base32(payload).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written down, so that Spark knows its size before it chooses how to join.
    again = stored(digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    rows = pages.select("page_id", "url", payload.alias("payload"), sha1_base32(payload).alias("digest")).join(
        again, ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    head = F.when(revisit, F.lit("")).otherwise(F.lit(_HTTP))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    target = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        line("WARC-Record-ID", F.coalesce(F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
                                          F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.lit(date)), F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.coalesce(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))), F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(head) + F.octet_length(body)).cast("string")), F.lit(GAP), head, body)
    rows.select(record.alias("value")).write.option("lineSep", GAP).text(path)


def _header(name: str) -> Column:
    return F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every MAGIC, which the texts no longer hold.

    Blocks and numbers give the order in a file, but may differ in the next scan."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"), "value",
        F.substring_index("value", GAP, 1).alias("header"))


def _reachable(cuts: DataFrame) -> DataFrame:
    """``cuts`` (``file``, ``at``, ``next``: where the record's successor would begin,
    ``end``: where the next cut is) with ``record``: whether the file's start leads there."""
    in_file = Window.partitionBy("file").orderBy("at")
    broken = F.col("next").isNull() | (F.col("next") != F.col("end"))
    entered = cuts.where(broken & F.col("next").isNotNull()).select("file", F.col("next").alias("at")).distinct().withColumn(
        "entered", F.lit(True))
    # Nothing leads into the middle of a run: it is reached as a whole or not at all.
    begins = F.coalesce(F.lag(broken).over(in_file), F.lit(True)) | F.col("entered").isNotNull()
    runs = cuts.join(entered, ["file", "at"], "left").withColumn("begins", begins).withColumn(
        "run", F.max(F.when(F.col("begins"), F.col("at"))).over(in_file)).drop("entered", "begins").checkpoint()
    jumps = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("to")).where("to is not null").checkpoint()
    reached = runs.where("at = 0").select("file", "run").distinct().checkpoint()
    count, before = reached.count(), -1
    while count != before:
        further = reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = reached.unionByName(further).distinct().checkpoint()
        jumps = jumps.join(jumps.select("file", F.col("run").alias("to"), F.col("to").alias("beyond")), ["file", "to"]) \
            .select("file", "run", F.col("beyond").alias("to")).checkpoint()
        count, before = reached.count(), count
    return runs.join(reached.withColumn("record", F.lit(True)), ["file", "run"], "left").drop("run")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``header`` and ``block`` (the content) of every record of uncompressed
    archives.  Records that their file cuts short are left out."""
    prepare(spark)
    length = F.octet_length("value") + len(MAGIC)
    in_order = Window.partitionBy("file").orderBy("block", "number")
    # Places and texts come from one scan: the next one may split the files elsewhere.
    chunks = stored(_chunks(spark, path).select(
        *_CHUNK, "value", length.cast("long").alias("length"),
        (F.octet_length("header") + len(MAGIC) + 2 * len(GAP) + _header("Content-Length").try_cast("long")).alias("size")), "cuts")
    # The text before a file's first MAGIC is no record and has a negative place.
    cuts = chunks.drop("value").withColumn("end", F.sum("length").over(in_order) - len(MAGIC)).withColumn(
        "at", F.col("end") - F.col("length"))
    found = _reachable(cuts.where("at >= 0").withColumn("next", F.col("at") + F.col("size")))
    whole = F.col("record") & (F.col("next") == F.col("end"))
    # What isn't a record in one piece; written down, so that Spark knows its size.
    last = F.max(F.when(F.col("record"), F.struct("at", "next"))).over(Window.partitionBy("file").orderBy("at"))
    odd = stored(found.withColumn("of", last).where(~F.coalesce(whole, F.lit(False))).select(
        *_CHUNK, "at", F.col("of.at").alias("start"), F.col("of.next").alias("stop"), "end"), "pieces")
    rows = chunks.select(*_CHUNK, "value", F.substring_index("value", GAP, 1).alias("header")).join(
        odd.withColumn("odd", F.lit(True)), _CHUNK, "left")
    single = rows.where("odd is null and value <> ''").select("file", "header", "value")
    pieces = rows.where("start is not null and at < stop").groupBy("file", "start").agg(
        F.array_sort(F.collect_list(F.struct("at", "value"))).alias("pieces"), F.max("end").alias("end"), F.first("stop").alias("stop"))
    joined = pieces.where("end = stop").select("file", F.array_join("pieces.value", MAGIC).alias("value"))
    both = single.unionByName(joined.select("file", F.substring_index("value", GAP, 1).alias("header"), "value"))
    begin = F.length("header") + len(GAP)
    return both.select("file", "header", F.substring("value", begin + 1, F.length("value") - begin - len(GAP)).alias("block"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``record_type``, ``refers_to``, ``url``, ``digest`` (as the record states
    it) and ``payload`` (null for revisits) of the records that ``write_archives`` wrote."""
    def number(name: str) -> Column:
        return F.regexp_extract(_header(name), r"<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    revisit = _header("WARC-Type") == "revisit"
    payload = F.substring("block", F.length(F.substring_index("block", GAP, 1)) + len(GAP) + 1, F.length("block"))
    return read_archives(spark, path).select(
        number("WARC-Record-ID").alias("page_id"), _header("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"), F.nullif(_header("WARC-Target-URI"), F.lit("")).alias("url"),
        F.regexp_extract(_header("WARC-Payload-Digest"), "^sha1:(.*)$", 1).alias("digest"), F.when(~revisit, payload).alias("payload"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to new archives and described from the records read back."""
    return archive_and_describe(read(spark, tables_dir, "pages"))


def archive_and_describe(pages: DataFrame) -> DataFrame:
    spark = prepare(pages.sparkSession)
    path = work_folder(spark, "warc")
    write_archives(pages, path, date="2026-01-01T00:00:00Z")
    described = stored(read_pages(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(sha1_base32(F.col("payload")), "digest").alias("payload_digest"), "record_type", "refers_to"), "records")
    responses = described.where("record_type = 'response'")
    # Several pages may revisit one response: the join's skew is Spark's to split.
    revisits = described.where("record_type = 'revisit'").drop("payload_bytes").join(
        responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct(), ["refers_to", "payload_digest"])
    return responses.unionByName(revisits)
