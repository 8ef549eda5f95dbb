"""Jobs that format ledger values and report run metadata for display."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallyloom.functions import labels, numbers
from tallyloom.functions.columns import replace_nan_with_null
from tallyloom.functions.display import formatted, format_duration, format_datetime
from tallyloom.operators.rows import json_records, melt
from tallyloom.queries.common import ROW_ID, ledger
from tallyloom.sources.tables import read_table


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each adjustment to two decimal places using both the analysis and sheet export rounding rules."""
    adjustment = col("adjustment")
    return replace_nan_with_null(ledger(spark, data_dir)).select(
        ROW_ID,
        numbers.round_scaled(adjustment).alias("scaled_2dp"),
        numbers.round_half_up(adjustment).alias("nearest_2dp"),
        "units",
    )


def format_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format amounts with zero, one and two decimal places, and as percentages."""
    text_columns = {
        f"text_{places}": numbers.fixed_text(col("value"), places)
        for places in range(3)
    }
    formatted_df = (
        _read_amounts(spark, data_dir).withColumns(text_columns).drop("value")
    )
    return formatted_df.withColumn("pct_text", concat("text_1", lit("%")))


def format_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format amounts with thousands separators for the English and Spanish locales, and for statistics cards."""
    english_df = _read_amounts(spark, data_dir).withColumn(
        "text_en", numbers.format_grouped(col("value"))
    )
    return english_df.withColumns(
        {
            "text_es": numbers.in_spanish(col("text_en")),
            "text_card": numbers.format_grouped(col("value"), max_places=3),
        }
    ).drop("value")


def format_digit_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply spreadsheet number formats: phone, postcode and space-separated masks, and engineering notation."""
    formats = {
        "phone_text": (ROW_ID, "(000) 000-0000"),
        "postcode_text": (ROW_ID, "00000-0000"),
        "units_text": ("units", "0 000 000"),
        "expenses_text": ("expenses", "# ##0.00"),
        "revenue_text": ("revenue", "##0.0E+0"),
        "adjustment_text": ("adjustment", "##0.0E+0"),
    }
    text_columns = (
        formatted(col(source_col), format_code).alias(name)
        for name, (source_col, format_code) in formats.items()
    )
    return ledger(spark, data_dir).select(ROW_ID, *text_columns)


def format_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply spreadsheet date and time formats to the booked and received timestamps and the delay between them."""
    booked_at = col("booked_at")
    received_at = col("received_at")
    return ledger(spark, data_dir).select(
        ROW_ID,
        format_datetime(booked_at, "dddd, mmmm d, yyyy").alias("booked_day_text"),
        format_datetime(booked_at, "h:mm AM/PM").alias("booked_time_text"),
        format_datetime(received_at, "yyyy-mm-dd hh:mm:ss.000").alias("received_text"),
        format_duration(received_at - booked_at, "[h]:mm:ss.0").alias("delay_text"),
    )


def format_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format cells of several data types as preview text, chart keys and truncated headers."""
    value = col("value")
    cells = melt(
        ledger(spark, data_dir),
        [ROW_ID],
        ["region_name", "category", "units", "approved"],
        "string",
    )
    return cells.withColumns(
        {
            "preview_text": labels.preview_text(value),
            "key_text": labels.key_text(value),
            "short_text": labels.truncate_heading(value),
        }
    ).drop("value")


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generation timestamp, date and output name of each report's first run."""
    started_at = col("started_at")
    return read_table(spark, data_dir, "report_configs").select(
        "report_id",
        labels.format_timestamp_minutes(started_at).alias("generated_at"),
        labels.format_date(started_at).alias("generated_on"),
        labels.output_name(col("report_name"), started_at).alias("output_name"),
    )


def to_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each ledger row as a JSON object."""
    return json_records(ledger(spark, data_dir), ROW_ID)


def _read_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    amounts = melt(
        ledger(spark, data_dir), [ROW_ID], ["revenue", "adjustment"], "double"
    )
    return amounts.withColumnRenamed("column_name", "measure")
