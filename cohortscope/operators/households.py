"""People who share mortgages, directly or through others, as households, and fair groups of them for experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.cohorts import links
from cohortscope.operators.graph import components


def household_members(applicants: DataFrame) -> DataFrame:
    """Each linked consumer's household, named after its smallest consumer, with one of the mortgages that it is linked to.

    Every consumer of a mortgage is joined to its smallest one, so a mortgage with many people adds as many
    edges as it has people.
    """
    linked = links(applicants).distinct()
    heads = linked.groupBy("mortgage_id").agg(F.min("consumer_id").alias("head"))
    edges = linked.join(heads, "mortgage_id").select(F.col("consumer_id").alias("u"), F.col("head").alias("v"))
    return components(edges).select(F.col("node").alias("consumer_id"), F.col("component").alias("household_id")).checkpoint()


def mortgage_households(applicants: DataFrame, members: DataFrame) -> DataFrame:
    """The household of each linked mortgage; all of a mortgage's people are in the same one."""
    heads = links(applicants).groupBy("mortgage_id").agg(F.min("consumer_id").alias("consumer_id"))
    return heads.join(members, "consumer_id").select("mortgage_id", "household_id")


def households(applicants: DataFrame) -> DataFrame:
    """Per linked consumer, the household and its numbers of people and of mortgages."""
    members = household_members(applicants)
    people = members.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_consumers"))
    held = mortgage_households(applicants, members).groupBy("household_id").agg(F.count(F.lit(1)).alias("household_mortgages"))
    return members.join(people, "household_id").join(held, "household_id").select("consumer_id", "household_id", "household_consumers", "household_mortgages")


def outreach_experiment_groups(mortgages: DataFrame, first_emails: DataFrame, applicants: DataFrame) -> DataFrame:
    """Split the open mortgages never emailed into an email and a control group, household by household.

    A hash of the household, or of the mortgage where nobody is linked, draws the group, so it stays the same
    when others come or go. Takes staged tables.
    """
    waiting = mortgages.filter(F.col("mortgage_state") == "open").join(first_emails, "mortgage_id", "left_anti").select("mortgage_id", "lender")
    grouped = waiting.join(mortgage_households(applicants, household_members(applicants)), "mortgage_id", "left")
    # ids of households and of mortgages could coincide, so each kind draws with a key of its own
    key = F.when(F.col("household_id").isNotNull(), F.concat(F.lit("household "), "household_id")).otherwise(F.concat(F.lit("mortgage "), "mortgage_id"))
    group = F.when(F.pmod(F.xxhash64(key), F.lit(2)) == 0, "email").otherwise("control")
    return grouped.select("mortgage_id", "lender", "household_id", group.alias("test_group"))
