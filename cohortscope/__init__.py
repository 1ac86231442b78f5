"""Cohort, funnel and outcome analytics for account engagement programmes on Apache Spark.

The package turns three raw tables -- accounts (mortgages), a bridge of applicant links and a
consumer event log -- into first-contact cohorts, month-by-month engagement, funnel depth, outcome
reports, data-quality checks and early-signal statistics. Every operator is a plain function from
DataFrames to a DataFrame built from Spark SQL expressions, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
