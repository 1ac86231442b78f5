"""End-to-end jobs that write their results: seed load, model build, staged-event publishing,
the quality report and the behavioural-signals run.

Every job writes under an output folder passed in by the caller and replaces what an earlier
run left there, so a rerun over the same inputs gives the same tables. Downstream steps read the
written tables back instead of recomputing their inputs, which also cuts long lineages: a lost
executor only recomputes from the last written table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.functions import month_start
from cohortscope.operators import profiling as P
from cohortscope.operators import quality as Q
from cohortscope.operators import regression as R
from cohortscope.operators import signals as SG
from cohortscope.operators.engagement import engagement_funnel, engagement_spine, mart_mortgage_detail
from cohortscope.operators.marts import mart_cohort_engagement, mart_cohort_summary
from cohortscope.operators.staging import STAGED_EVENTS_SCHEMA, stg_events
from cohortscope.plans.models import Models
from cohortscope.sources import RAW_SCHEMAS, check_columns, load_seed_csv, publish_model, read_published, read_sources, read_table

COUNT_SCHEMA = "{name} string, row_count bigint"

# Independent tables are written by concurrent Spark jobs submitted from this many threads, so
# small jobs overlap instead of leaving cores idle between stages.
DEFAULT_PARALLEL_WRITES = 4


def _concurrently(tasks: dict[str, Callable[[], object]], workers: int = DEFAULT_PARALLEL_WRITES) -> dict[str, object]:
    """Run independent callables (each submitting Spark jobs) on a thread pool; results by name."""
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def _counts(spark: SparkSession, name_col: str, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, COUNT_SCHEMA.format(name=name_col))


def _row_count(df: DataFrame) -> int:
    """Rows of ``df``, decoding every column so that malformed values fail the count.

    A plain count lets the optimizer skip reading columns; aggregating a hash of all columns
    forces each value to be read and parsed.
    """
    return df.agg(F.count(F.lit(1)), F.max(F.xxhash64(*[F.col(c) for c in df.columns]))).first()[0]


# seed load
def seed_load(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the three raw sources with declared, all-nullable schemas and publish them by name.

    ``fmt`` is 'parquet' (``<dir>/<name>.parquet``) or 'csv' (headered ``<dir>/<name>.csv``).
    Nothing is dropped or repaired. A value that does not fit its declared type fails the load:
    Parquet columns that are missing or of another physical type are rejected, and CSV is parsed in
    FAILFAST mode while every column is read for the count.
    """
    counts = []
    for name, schema in RAW_SCHEMAS.items():
        if fmt == "csv":
            df = load_seed_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", schema)
        else:
            df = read_table(spark, data_dir, name)
            check_columns(spark, data_dir, name)
        publish_model(df, name)
        counts.append((name, _row_count(df)))
    return _counts(spark, "table_name", counts)


def load_csv_seeds(spark: SparkSession, csv_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Turn headered ``<csv_dir>/<name>.csv`` seeds into ``<out_dir>/<name>.parquet``, which every job can read.

    Empty fields become null. A missing column or a value that does not fit its type stops the load.
    """
    seeds = {name: load_seed_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema) for name, schema in RAW_SCHEMAS.items()}
    return {name: publish_model(df, name, f"{out_dir.rstrip('/')}/{name}.parquet") for name, df in seeds.items()}


# model build
def build_models(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Build and publish the nine layered models under ``out_dir/<model>``, in dependency order.

    Each model is computed from the already published tables it reads and written once
    (replacing an earlier build); the per-mortgage facts behind the spine, funnel and detail models
    are checkpointed once and shared by all three.
    """
    m = Models(read_sources(spark, data_dir))
    published: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        published[name] = publish_model(df, name, f"{out_dir.rstrip('/')}/{name}")
        return published[name]

    # cached_property values live in the instance dict; replacing them points later models at
    # the published tables.
    staging = {"stg_mortgages": m.stg_mortgages, "stg_applicants": m.stg_applicants, "stg_events": m.stg_events}
    done = _concurrently({name: (lambda n=name, df=df: publish(n, df)) for name, df in staging.items()})
    for name, df in done.items():
        m.__dict__[name] = df
    m.__dict__["mortgage_cohorts"] = publish("int_mortgage_cohorts", m.mortgage_cohorts)
    facts = m.cohort_facts.checkpoint()
    per_mortgage = {"int_engagement_spine": engagement_spine(facts), "int_engagement_funnel": engagement_funnel(facts)}
    _concurrently({name: (lambda n=name, df=df: publish(n, df)) for name, df in per_mortgage.items()})
    detail = publish("mart_mortgage_detail", mart_mortgage_detail(facts))
    marts = {"mart_cohort_engagement": mart_cohort_engagement(detail), "mart_cohort_summary": mart_cohort_summary(detail)}
    _concurrently({name: (lambda n=name, df=df: publish(n, df)) for name, df in marts.items()})
    return published


MODEL_NAMES = (
    "stg_mortgages",
    "stg_applicants",
    "stg_events",
    "int_mortgage_cohorts",
    "int_engagement_spine",
    "int_engagement_funnel",
    "mart_cohort_engagement",
    "mart_cohort_summary",
    "mart_mortgage_detail",
)


def model_build(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build the nine models and report (model_name, row_count) of each published table."""
    published = build_models(spark, data_dir, out_dir)
    counts = _concurrently({name: published[name].count for name in MODEL_NAMES})
    return _counts(spark, "model_name", [(name, counts[name]) for name in MODEL_NAMES])


# staged events, partitioned by month
def publish_staged_events(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the staged event log once, partitioned by event month, and report rows per partition.

    Rows without a date go to the null partition. A rerun replaces the folder's contents. Later
    jobs read the folder with :func:`read_staged_events`, and filters on ``event_month`` prune
    whole partitions.
    """
    staged = stg_events(read_table(spark, data_dir, "consumer_events")).withColumn(
        "event_month", month_start(F.col("event_date"))
    )
    # Range-partition on (month, event id) so each task writes one or two months: few, large files
    # per month, and a busy month is spread over several tasks instead of one.
    clustered = staged.repartitionByRange("event_month", "event_id")
    publish_model(clustered, "stg_events_by_month", out_dir, ["event_month"])
    return (
        read_staged_events(spark, out_dir, keep_month=True)
        .groupBy("event_month")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


STAGED_EVENT_COLUMNS = (
    "event_id",
    "consumer_id",
    "mortgage_id",
    "event_date",
    "event_alias",
    "event_category",
    "dq_engagement_no_mortgage",
)


def read_staged_events(spark: SparkSession, path: str, keep_month: bool = False) -> DataFrame:
    """Read a folder written by :func:`publish_staged_events` back as staged events."""
    schema = T.StructType([*STAGED_EVENTS_SCHEMA.fields, T.StructField("event_month", T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    cols = [*STAGED_EVENT_COLUMNS, "event_month"] if keep_month else list(STAGED_EVENT_COLUMNS)
    return df.select(*cols)


# quality report
def quality_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build the checked models under ``out_dir`` and evaluate all 25 checks over them."""
    published = build_models(spark, data_dir, out_dir)
    return Q.quality_report(published.__getitem__, spark)


def failed_checks(report: DataFrame) -> list[tuple[str, str, str, int]]:
    """(model, column, check, failures) of every failing check; at most 25 rows."""
    rows = report.filter(~F.col("passed")).select("model", "column_name", "check_name", "failures").collect()
    return [tuple(r) for r in rows]


# whole warehouse
def warehouse_refresh(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load CSV seeds, build the nine models from them and run all checks; a row per relation.

    Everything is replaced under ``out_dir``, where :func:`open_warehouse` finds it in later sessions.
    Failing checks are counted and leave the models published.
    """
    relations = [("seed", load_csv_seeds(spark, csv_dir, out_dir))]
    models = build_models(spark, out_dir, out_dir)
    relations.append(("model", models))
    counts = [(name, kind, df.count()) for kind, tables in relations for name, df in tables.items()]
    checks = Q.quality_report(models.__getitem__, spark).groupBy(F.col("model").alias("relation_name"))
    checks = checks.agg(F.count("*").alias("checks_run"), F.count_if(~F.col("passed")).alias("checks_failed"))
    found = spark.createDataFrame(counts, "relation_name string, relation_type string, row_count long")
    return found.join(checks, "relation_name", "left").fillna(0, ["checks_run", "checks_failed"])


def open_warehouse(spark: SparkSession, out_dir: str) -> None:
    """Make the seeds and models that :func:`warehouse_refresh` left in ``out_dir`` readable by name."""
    for name in (*RAW_SCHEMAS, *MODEL_NAMES):
        suffix = ".parquet" if name in RAW_SCHEMAS else ""
        read_published(spark, f"{out_dir.rstrip('/')}/{name}{suffix}").createOrReplaceTempView(name)


# behavioural-signals run
def signal_notebook(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the whole signals analysis and write every table under ``out_dir/<table>``.

    The per-mortgage base is written first and every analysis table is computed from the written
    copy. Returns (table_name, row_count) for each table written.
    """
    m = Models(read_sources(spark, data_dir))
    s = m.sources
    out = out_dir.rstrip("/")
    written: dict[str, int] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        table = publish_model(df, name, f"{out}/{name}")
        written[name] = table.count()
        return table

    def write_all(tables: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        return _concurrently({name: (lambda n=name, build=build: write(n, build())) for name, build in tables.items()})

    raw = {"mortgages": s.mortgages, "applicants": s.applicants, "consumer_events": s.events}
    by_alias = P.alias_counts(s.events)
    first = write_all(
        {
            "signal_frame": lambda: m.signal_frame,
            "table_profile": lambda: P.table_profile(raw),
            "portfolio_counts": lambda: P.portfolio_counts(s.mortgages),
            "expiry_year_by_state": lambda: P.expiry_year_by_state(s.mortgages),
            "event_volume": lambda: P.event_volume(by_alias),
            "monthly_event_volume": lambda: P.monthly_event_volume(by_alias),
            "bridge_cardinality": lambda: P.bridge_cardinality(s.applicants),
            "null_profile": lambda: P.null_profile(raw),
            "null_rate_by_event_type": lambda: P.null_rate_by_event_type(by_alias),
            "dq_open_with_closed_date": lambda: Q.dq_open_with_closed_date(s.mortgages),
            "dq_engagement_no_mortgage": lambda: Q.dq_engagement_no_mortgage(by_alias),
            "dq_mortgages_without_consumer": lambda: Q.dq_mortgages_without_consumer(s.mortgages, s.applicants),
            "dq_closed_before_expiry": lambda: Q.dq_closed_before_expiry(s.mortgages),
            "dq_alias_format": lambda: Q.dq_alias_format(by_alias),
            "dq_multi_mortgage_consumers": lambda: Q.dq_multi_mortgage_consumers(s.applicants),
            "dq_orphan_impact": lambda: Q.dq_orphan_impact(s.mortgages, s.applicants, s.events),
        }
    )
    frame = first["signal_frame"]
    second = write_all(
        {
            "signal_base": lambda: SG.signal_base_view(frame),
            "engagement_timing_flags": lambda: SG.engagement_timing_flags(frame),
        }
    )
    base, timing = second["signal_base"], second["engagement_timing_flags"]
    write_all(
        {
            "universe_waterfall": lambda: SG.universe_waterfall(base, s.events),
            "funnel_conversion": lambda: SG.funnel_conversion(base),
            "funnel_by_lender": lambda: SG.funnel_by_lender(base),
            "open_expiry_status": lambda: SG.open_expiry_status(m.stg_mortgages),
            "outcome_by_funnel_stage": lambda: SG.outcome_by_funnel_stage(base),
            "intent_switch_rate": lambda: SG.intent_switch_rate(base),
            "intent_odds_ratio": lambda: SG.intent_odds_ratio(base),
            "days_to_intent_histogram": lambda: SG.days_to_intent_histogram(base),
            "days_to_intent_quantiles": lambda: SG.days_to_intent_quantiles(base),
            "cohort_rate_matrix": lambda: SG.cohort_rate_matrix(base),
            "timing_outcome_rates": lambda: SG.timing_outcome_rates(timing),
            "switch_logistic_regression": lambda: R.switch_logistic_regression(base),
        }
    )
    return _counts(spark, "table_name", sorted(written.items()))
