"""Declared schemas and readers for the three raw sources.

Every field is nullable so that the quality checks can see bad rows. Ids are 64-bit integers and
event times are timestamps without a time zone. Reads never infer types: Parquet files are read
with the declared schema, and CSV seeds are parsed in FAILFAST mode, so a value that does not fit
its type stops the load instead of turning into a null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MORTGAGES_SCHEMA = T.StructType(
    [
        T.StructField("mortgage_id", T.LongType(), True),
        T.StructField("firm_alias", T.StringType(), True),
        T.StructField("mortgage_type", T.StringType(), True),
        T.StructField("mortgage_state", T.StringType(), True),
        T.StructField("mortgage_expiry_date", T.DateType(), True),
        T.StructField("mortgage_closed_date", T.DateType(), True),
    ]
)

APPLICANTS_SCHEMA = T.StructType(
    [
        T.StructField("applicant_id", T.LongType(), True),
        T.StructField("applicant_mortgage_id", T.LongType(), True),
        T.StructField("applicant_consumer_id", T.LongType(), True),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("event_consumer_id", T.LongType(), True),
        T.StructField("event_mortgage_id", T.LongType(), True),
        T.StructField("event_created_date", T.TimestampNTZType(), True),
        T.StructField("event_alias", T.StringType(), True),
    ]
)

# Source name -> declared schema. The event log's table is called consumer_events.
RAW_SCHEMAS = {
    "mortgages": MORTGAGES_SCHEMA,
    "applicants": APPLICANTS_SCHEMA,
    "consumer_events": EVENTS_SCHEMA,
}


# The log of mortgages' changes of state is optional: only the outcome trend reads it.
STATE_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("changed_mortgage_id", T.LongType(), True),
        T.StructField("new_state", T.StringType(), True),
        T.StructField("changed_date", T.DateType(), True),
    ]
)


@dataclass(frozen=True)
class Sources:
    """The three raw tables, as read."""

    mortgages: DataFrame
    applicants: DataFrame
    events: DataFrame


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw source from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of mortgages' changes of state from ``<data_dir>/mortgage_state_changes.parquet``."""
    return spark.read.schema(STATE_CHANGES_SCHEMA).parquet(_table_path(data_dir, "mortgage_state_changes"))


def check_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail if the files of a Parquet source lack a declared column, which would read as nulls."""
    found = spark.read.parquet(_table_path(data_dir, name)).columns
    if missing := [c for c in RAW_SCHEMAS[name].names if c not in found]:
        raise ValueError(f"{name} lacks the columns {missing}; it has {found}")


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the three raw sources of a data folder. Nothing is evaluated yet.

    Joins with the mortgages are sort-merge joins. Spark judges a side by its share of the compressed file,
    which is a byte or two for a mortgage id, and would send millions of ids through its driver to every task.
    """
    return Sources(
        mortgages=read_table(spark, data_dir, "mortgages").hint("merge"),
        applicants=read_table(spark, data_dir, "applicants"),
        events=read_table(spark, data_dir, "consumer_events"),
    )


def load_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV seed with a declared schema; empty fields become null.

    Dates are ``yyyy-MM-dd`` and timestamps ISO-8601. A malformed value or a missing column fails the
    read. Quoted values may hold line breaks and doubled quotes, so each file is read by one task: store
    a large seed as a folder of many files.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]][['T']HH:mm:ss[.SSSSSS]]")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .csv(path)
    )
