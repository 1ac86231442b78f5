"""The order in which people take their steps: from a review to an intent, and the paths that many share."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.functions import repair_alias
from cohortscope.operators.cohorts import links
from cohortscope.session import shared_dir

#: A path is frequent if this percentage of all people with a step follow it.
FREQUENT_PCT = 1


def steps(events: DataFrame) -> DataFrame:
    """The funnel steps of the raw event log: who, when (to the microsecond) and which stage."""
    stage = repair_alias(F.col("event_alias"))
    known = F.col("event_consumer_id").isNotNull() & F.col("event_created_date").isNotNull() & stage.isin(*config.STAGES)
    return events.filter(known).select(F.col("event_consumer_id").alias("consumer_id"), F.col("event_created_date").alias("time"), stage.alias("stage"))


def review_to_intent(events: DataFrame, applicants: DataFrame, mortgages: DataFrame) -> DataFrame:
    """Per person with a review or an intent: the first review, the next intent after it, and whether they switched.

    ``events`` is the raw log, ``applicants`` and ``mortgages`` are staged. An intent at the very time of
    the review does not follow it. Only people who show intent both before and after their first review need a
    second look at their intents; everyone else is settled by their first and last one.
    """
    acts = steps(events).filter(F.col("stage").isin("start_review", "intent"))
    intent = F.when(F.col("stage") == "intent", F.col("time"))
    firsts = acts.groupBy("consumer_id").agg(
        F.min(F.when(F.col("stage") == "start_review", F.col("time"))).alias("first_review"), F.min(intent).alias("first_intent"), F.max(intent).alias("last_intent")
    )
    mixed = firsts.filter((F.col("first_intent") <= F.col("first_review")) & (F.col("last_intent") > F.col("first_review")))
    later = acts.filter(F.col("stage") == "intent").join(mixed.select("consumer_id", "first_review"), "consumer_id").filter(F.col("time") > F.col("first_review"))
    following = later.groupBy("consumer_id").agg(F.min("time").alias("following"))
    switched = (
        links(applicants)
        .join(mortgages.filter(F.col("mortgage_state") == "switched").select("mortgage_id"), "mortgage_id", "left_semi")
        .select("consumer_id").distinct().withColumn("has_switched", F.lit(True))
    )
    reviewed, shown = F.col("first_review"), F.col("first_intent")
    next_intent = F.when(shown > reviewed, shown).otherwise(F.col("following"))
    path = (
        F.when(reviewed.isNull(), "intent_only").when(F.col("next_intent").isNotNull(), "review_then_intent")
        .when(shown.isNotNull(), "intent_before_review").otherwise("review_only")
    )
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("next_intent", "first_review")]
    return (
        firsts.join(following, "consumer_id", "left").join(switched, "consumer_id", "left").withColumn("next_intent", next_intent)
        .select(
            "consumer_id", "first_review", "next_intent", path.alias("path"), ((micros[0] - micros[1]) / 3.6e9).alias("hours_to_intent"),
            F.coalesce("has_switched", F.lit(False)).alias("has_switched"),
        )
    )


def needed_moments(batches: Iterator[pd.DataFrame], longest: int) -> Iterator[pd.DataFrame]:
    """Leave out moments that no path of up to ``longest`` steps needs, from rows in order of person, month and time.

    A path is found at its earliest: each of its steps is the first of its stage after the step before. The
    fewest steps of any path whose earliest match ends at a moment is one more than the fewest at any moment
    since that stage came last. Moments that only longer paths end at can go, so someone with any number of
    steps a month keeps a bounded number.
    """
    person, since = None, []
    for b in batches:
        keep = []
        for consumer, month, stages in zip(b["consumer_id"], b["month"], b["stages"], strict=True):
            if (consumer, month) != person:
                person, since = (consumer, month), [0] * len(config.STAGES)
            here = [s for s in range(len(config.STAGES)) if stages >> s & 1]
            fewest = {s: since[s] + 1 for s in here}
            lowest = min(fewest.values())
            since = [lowest if s in fewest else min(n, lowest) for s, n in enumerate(since)]
            keep.append(lowest <= longest)
        yield b[keep]


def frequent_stage_paths(events: DataFrame, frequent_pct: float = FREQUENT_PCT) -> DataFrame:
    """Sequences of two or more funnel stages that at least ``frequent_pct`` percent of people go through.

    ``events`` is the raw log. Each step of a path comes strictly later than the one before, others may lie
    between, and stages may repeat. Returns ``path``, ``stages`` (its length), ``consumers`` who follow it and
    ``pct_of_consumers`` with any step. Sequences are mined with PrefixSpan. A path can't be frequent if it is
    longer than what enough people do at all, so very busy people are first cut down to what such paths need.
    """
    shared_dir(events.sparkSession)
    bit = F.element_at(F.create_map(*[F.lit(x) for i, s in enumerate(config.STAGES) for x in (s, 1 << i)]), F.col("stage"))
    moments = steps(events).groupBy("consumer_id", "time").agg(F.bit_or(bit).alias("stages")).checkpoint()
    per_person = moments.groupBy("consumer_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_person.groupBy("n").agg(F.count(F.lit(1)).alias("people"))
    # one row per number of moments, however many people there are
    reach, total = F.sum("people").over(Window.orderBy(F.desc("n"))), F.sum("people").over(Window.partitionBy())
    enough = F.when(100 * F.col("reach") >= frequent_pct * F.col("total"), F.col("n"))
    people, longest = sizes.select("n", reach.alias("reach"), total.alias("total")).agg(F.max("total"), F.max(enough)).first()
    least = math.ceil(frequent_pct * (people or 0) / 100)

    # only people with more moments than the longest path has steps can have some that no path needs
    busy = per_person.filter(F.col("n") > F.lit(longest)).select("consumer_id")
    month = F.trunc(F.col("time").cast("date"), "month").cast("string").alias("month")
    theirs = moments.join(busy, "consumer_id", "left_semi").select("consumer_id", month, "time", "stages")
    dealt = theirs.repartition("consumer_id", "month").sortWithinPartitions("consumer_id", "month", "time")
    needed = dealt.mapInPandas(lambda b: needed_moments(b, longest), dealt.schema).drop("month").unionByName(moments.join(busy, "consumer_id", "left_anti"))
    taken = F.array_compact(F.array(*[F.when(F.col("stages").bitwiseAND(1 << i) > 0, F.lit(s)) for i, s in enumerate(config.STAGES)]))
    ordered = F.sort_array(F.collect_list(F.struct("time", taken.alias("taken"))))
    sequences = needed.groupBy("consumer_id").agg(F.transform(ordered, lambda x: x["taken"]).alias("sequence")).checkpoint()
    # half a person below the least count, so that no rounding decides
    mined = PrefixSpan(minSupport=(least - 0.5) / (people or 1) if least else 1.0, maxPatternLength=max(longest or 1, 1))
    found = mined.findFrequentSequentialPatterns(sequences)
    single = found.filter((F.size("sequence") > 1) & F.forall("sequence", lambda x: F.size(x) == 1))
    return single.select(
        F.array_join(F.flatten("sequence"), " > ").alias("path"), F.size("sequence").alias("stages"), F.col("freq").alias("consumers"),
        (100 * F.col("freq") / F.lit(people or 1)).alias("pct_of_consumers"),
    )
