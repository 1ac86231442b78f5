"""Scalar helpers: half-up percentages, month indexes, alias repair and distributed ranking."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cohortscope.functions import month_index, pct_half_up, repair_alias
from cohortscope.operators.ranking import global_rank


def test_pct_half_up_published_cases(spark):
    rows = [(2, 1), (32, 10), (32, 18), (26, 1), (26, 10), (32, 14), (0, 0)]
    df = spark.createDataFrame(rows, "d long, n long").select(pct_half_up(F.col("n"), F.col("d")).alias("p"))
    assert [r["p"] for r in df.collect()] == [50.0, 31.3, 56.3, 3.8, 38.5, 43.8, None]


def test_pct_half_up_matches_exact_decimal(spark):
    df = (
        spark.range(1, 301)
        .withColumnRenamed("id", "d")
        .select("d", F.explode(F.sequence(F.lit(0), F.col("d"))).alias("n"))
        .select("n", "d", pct_half_up(F.col("n"), F.col("d")).alias("p"))
    )
    for r in df.collect():
        exact = (Decimal(100 * r["n"]) / Decimal(r["d"])).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert r["p"] == float(exact), (r["n"], r["d"])


def test_month_index_counts_calendar_boundaries(spark):
    rows = [
        (dt.date(2025, 2, 1), dt.date(2025, 1, 31), 2),
        (dt.date(2025, 1, 20), dt.date(2025, 1, 31), 1),
        (dt.date(2025, 3, 10), dt.date(2024, 12, 15), 4),
        (dt.date(2024, 11, 30), dt.date(2025, 1, 1), -1),
    ]
    df = spark.createDataFrame(rows, "d date, s date, want int")
    assert all(r[0] == r[1] for r in df.select(month_index(F.col("d"), F.col("s")), "want").collect())


def test_repair_alias_only_touches_ascii_hyphens(spark):
    rows = [("email-sent",), ("Email-Sent",), (" intent",), ("logged‐in",), (None,)]
    df = spark.createDataFrame(rows, "a string")
    got = [r[0] for r in df.select(repair_alias(F.col("a"))).collect()]
    assert got == ["email_sent", "Email_Sent", " intent", "logged‐in", None]
    lowered = [r[0] for r in df.select(repair_alias(F.col("a"), lowercase=True)).collect()]
    assert lowered[1] == "email_sent"


def test_global_rank_orders_across_partitions(spark):
    words = [f"w{i:05d}" for i in range(0, 5000, 7)]
    df = spark.createDataFrame([(w,) for w in reversed(words)], "word string").repartition(13)
    ranked = {r["word"]: r["rank"] for r in global_rank(df, "word").collect()}
    assert ranked == {w: i + 1 for i, w in enumerate(sorted(words))}
