"""Jobs that compute approximate summaries of the ledger."""

from pyspark.sql import DataFrame, SparkSession
from tallyloom.operators import estimates
from tallyloom.queries.common import ROW_ID, ledger
from tallyloom.session import fresh_folder
from tallyloom.sinks.store import Store

DRAFT_SAMPLE_ONE_IN = 10


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts reported in each branch's summary."""
    ledger_df = ledger(spark, data_dir).filter("branch IS NOT NULL")
    return estimates.unique_counts(
        ledger_df, ["account", "region_name", "category", "note"], within=["branch"]
    )


def approx_frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which branches, accounts and notes are frequent enough to get their own bar or slice."""
    return estimates.estimate_frequent_labels(
        ledger(spark, data_dir), ["branch", "account", "note"]
    )


def sampled_chart_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a deterministic 10% ledger sample for draft charts, and estimate revenue by category from it."""
    ledger_df = ledger(spark, data_dir)
    sample_df = ledger_df.filter(estimates.is_sampled(ROW_ID, DRAFT_SAMPLE_ONE_IN))
    store = (
        Store(spark, fresh_folder(spark, "draft")).write({"sample": sample_df}).commit()
    )
    return estimates.estimate_totals_from_sample(
        ledger_df, store.read("sample"), DRAFT_SAMPLE_ONE_IN, "category", "revenue"
    )
