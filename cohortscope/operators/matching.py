"""Emailed mortgages against never-emailed ones that look alike, to tell the effect of emails from the choice of whom to email."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.session import shared_dir

TRAITS = ("lender", "mortgage_type", "expiry_year", "has_applicant")
RESULT = "trait string, value string, emailed_pct double, never_emailed_pct double, matched_pct double"


def trait_cells(base: DataFrame, applicants: DataFrame) -> DataFrame:
    """Mortgages counted by their traits, whether they were emailed and whether they switched.

    ``base`` is the signal base and ``applicants`` are staged. The rest of the work is on these cells, whose number
    depends on the traits' values and not on the size of the book.
    """
    on_file = applicants.filter(F.col("mortgage_id").isNotNull()).select("mortgage_id").distinct().withColumn("on_file", F.lit(True))
    traits = base.join(on_file, "mortgage_id", "left").select(
        "lender", "mortgage_type", F.year("expiry_date").cast("string").alias("expiry_year"),
        F.coalesce("on_file", F.lit(False)).cast("string").alias("has_applicant"), F.col("in_cohort").alias("emailed"), "is_switched",
    )
    return traits.groupBy(*TRAITS, "emailed", "is_switched").agg(F.count(F.lit(1)).cast("double").alias("n"))


def emailing_scores(cells: DataFrame, total: float) -> DataFrame:
    """``cells`` with ``score``, the fitted probability that a mortgage with these traits is emailed.

    A logistic regression with one 0/1 feature per value of each trait, an L2 penalty of strength 1 and a free
    intercept. Equal traits have equal scores.
    """
    values = F.array(*[F.concat(F.lit(f"{t}="), F.coalesce(F.concat(F.lit("'"), t), F.lit("null"))) for t in TRAITS])
    named = cells.withColumns({"values": values, "label": F.col("emailed").cast("double")})
    marked = CountVectorizer(inputCol="values", outputCol="features", binary=True).fit(named).transform(named)
    fit = LogisticRegression(weightCol="n", regParam=1.0 / total, elasticNetParam=0.0, standardization=False, family="binomial", maxIter=1000, tol=1e-10)
    scored = fit.fit(marked).transform(marked)
    return scored.withColumn("score", vector_to_array("probability")[1]).select(*cells.columns, "score")


def matched_email_effect(base: DataFrame, applicants: DataFrame) -> DataFrame:
    """How often each trait's values occur among emailed, never-emailed and matched never-emailed mortgages, and how often each group switched.

    Mortgages are matched within bands of one percent of their score: a never-emailed one weighs as much as there
    are emailed ones for each never-emailed one in its band. Where the matched percents of the traits agree with
    those of the emailed group, the remaining difference in ``is_switched`` is not due to these traits.
    No rows if either group is empty.
    """
    spark = base.sparkSession
    shared_dir(spark)
    cells = trait_cells(base, applicants).checkpoint()
    emailed, never = cells.agg(F.sum(F.col("n") * F.col("emailed")), F.sum(F.col("n") * (1 - F.col("emailed")))).first()
    if not emailed or not never:
        return spark.createDataFrame([], RESULT)
    banded = emailing_scores(cells, emailed + never).withColumn("band", F.floor(100 * F.col("score"))).withColumns(
        {"e": F.col("n") * F.col("emailed"), "u": F.col("n") * (1 - F.col("emailed"))}
    )
    weights = banded.groupBy("band").agg(F.try_divide(F.sum("e"), F.sum("u")).alias("weight"))
    weighed = banded.join(weights, "band").withColumn("m", F.when(F.col("u") > 0, F.col("u") * F.col("weight")).otherwise(0.0)).checkpoint()
    totals = weighed.agg(*[F.sum(c).alias(f"all_{c}") for c in "eum"])
    listed = [F.struct(F.lit(t).alias("trait"), F.col(t).alias("value"), F.lit(1).alias("w")) for t in TRAITS]
    listed.append(F.struct(F.lit("is_switched").alias("trait"), F.lit("1").alias("value"), F.col("is_switched").alias("w")))
    counts = weighed.select(F.explode(F.array(*listed)).alias("t"), "e", "u", "m").groupBy("t.trait", "t.value").agg(*[F.sum(F.col(c) * F.col("t.w")).alias(c) for c in "eum"])

    def share(c: str):
        return F.try_divide(100 * F.col(c), totals.select(f"all_{c}").scalar())

    return counts.select("trait", "value", share("e").alias("emailed_pct"), share("u").alias("never_emailed_pct"), share("m").alias("matched_pct"))
