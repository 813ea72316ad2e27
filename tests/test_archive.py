import brute
from metricguard.operators import archive as A


def test_clean_lines_and_tail(spark):
    # Made-up archive lines with padding, blank lines and a non-breaking space.
    lines = [("b.log", 0, " {a=1}\t"), ("b.log", 8, "\r"), ("a.log", 0, "x"), ("a.log", 2, " y "),
             ("b.log", 10, "{é=2}")]
    df = spark.createDataFrame(lines, "file string, pos bigint, line string")
    clean = {(r["file"], r["pos"]): r["line"] for r in A.clean_alert_lines(df).collect()}
    assert clean == {("b.log", 0): "{a=1}", ("a.log", 0): "x", ("a.log", 2): "y", ("b.log", 10): "{é=2}"}
    recent = [r["line"] for r in A.recent_alerts(A.clean_alert_lines(df), 3).orderBy("rank").collect()]
    assert recent == ["{é=2}", "{a=1}", "y"]
    saved = spark.createDataFrame([("b.log", 8), ("gone.log", 5)], "file string, position bigint")
    tail = {(r["file"], r["pos"]): r["next_position"] for r in A.tail_archive(df, saved).collect()}
    assert tail == {("b.log", 8): 10, ("b.log", 10): 17, ("a.log", 0): 2, ("a.log", 2): 9}
