"""Jobs that compute chart data from the ledger and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyloom.functions.aggregates import row_count, total, sum_columns
from tallyloom.functions.columns import replace_nan_with_null
from tallyloom.functions.numbers import format_percent
from tallyloom.operators import charts, series, trends
from tallyloom.queries.common import BAR, LEDGER_START, LINE, PIE, ROW_ID, ledger
from tallyloom.sources.tables import read_table
from tallyloom.specs import ChartSpec


def chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grouped data for all stored chart specs in one ledger scan. An invalid spec produces an error row."""
    specs = read_table(spark, data_dir, "chart_specs")
    return charts.compute_stored_charts(
        ledger(spark, data_dir), specs, "chart_id"
    ).points_and_errors()


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for revenue by region."""
    return _compute_chart_points(spark, data_dir, BAR).select("label", "pos", "value")


def group_sum_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data for revenue and expenses by month name."""
    return _compute_chart_points(spark, data_dir, LINE).select(
        "series", "label", "pos", "value"
    )


def group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data for revenue by category, with each slice's percentage."""
    slices = _compute_chart_points(spark, data_dir, PIE).select(
        "label", "pos", "value", "pct"
    )
    return slices.withColumn("pct_text", format_percent(col("pct")))


def order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the axis position of each account and unit count, ordered by key and by first occurrence."""
    return series.axis_positions(ledger(spark, data_dir), ROW_ID, ["account", "units"])


def row_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for revenue, with one bar per ledger row."""
    return series.row_series(
        ledger(spark, data_dir), ROW_ID, BAR.key, BAR.measures
    ).drop("series", "series_pos")


def row_series_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and expense series with one point per ledger row."""
    return series.row_series(ledger(spark, data_dir), ROW_ID, LINE.key, LINE.measures)


def row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's percentage of total revenue."""
    return series.row_shares(ledger(spark, data_dir), ROW_ID, PIE.key, *PIE.measures)


def top_groups_with_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data per region: the top nine accounts by units, plus one slice for all others."""
    return series.top_n_with_other(
        ledger(spark, data_dir), "region_name", "account", "units"
    )


def trend_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the per-row revenue and expense series to 1,000 buckets each."""
    return trends.downsample_envelope(ledger(spark, data_dir), ROW_ID, LINE.measures)


def simplify_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each branch's daily units series, keeping the points that preserve its shape."""
    simplified_lines = trends.simplify_lines(
        ledger(spark, data_dir), "branch", "booked_at", "units"
    )
    return simplified_lines.withColumnsRenamed({"day": "booked_on", "value": "units"})


def fit_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to each branch's daily revenue, and project it one week ahead."""
    trend_lines = trends.fit_trend_lines(
        ledger(spark, data_dir), "branch", "booked_at", "revenue", LEDGER_START.date()
    )
    return trend_lines.withColumnRenamed("projected", "next_week")


def warehouse_region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's order revenue and share of the total.

    Orders are pre-aggregated before each join to avoid skew on the customer and nation keys.
    """
    orders, customer, nation, region = (
        read_table(spark, data_dir, name)
        for name in ("orders", "customer", "nation", "region")
    )
    nation_regions = nation.join(region, expr("n_regionkey = r_regionkey")).filter(
        "r_name IS NOT NULL"
    )
    region_totals = (
        replace_nan_with_null(orders)
        .groupBy("o_custkey")
        .agg(row_count(), total("o_totalprice").alias("value"))
        .join(customer, expr("o_custkey = c_custkey"))
        .groupBy("c_nationkey")
        .agg(*sum_columns("n_rows", "value"))
        .join(nation_regions, expr("c_nationkey = n_nationkey"))
        .groupBy(col("r_name").alias("label"))
        .agg(*sum_columns("n_rows", "value"))
    )
    return series.with_shares(region_totals, [], ["label"]).select(
        "label", "pos", "n_rows", "value", "pct"
    )


def _compute_chart_points(
    spark: SparkSession, data_dir: str, spec: ChartSpec
) -> DataFrame:
    chart_list = charts.ChartList(ledger(spark, data_dir), [spec])
    return chart_list.points(chart_list.sums())
