"""User column selections that override the inferred defaults for a sheet's charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tallyloom.operators.table_sets import heading_pos

SELECTORS = ("category", "value", "time")
NO_TIME_COLUMN = "(none)"


def resolve_selections(changes: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the latest valid change per ``table_id`` and ``selector``.

    A change is valid if it names a heading or, for the time selector, ``(none)``. ``col_pos`` is
    the selected heading's position, or null for ``(none)``. Changes are deduplicated by selected
    name before the join to the headings, so a frequently edited sheet does not skew the join.
    """
    latest_changes = (
        changes.filter(col("selector").isin(*SELECTORS))
        .groupBy(col("sheet_id").alias("table_id"), "selector", "picked")
        .agg(F.max(struct("changed_at", "change_id")).alias("change"))
    )
    clears_time = (col("selector") == "time") & (col("picked") == NO_TIME_COLUMN)
    valid_changes = (
        latest_changes.join(tables.select("table_id", "headings"), "table_id")
        .withColumn("col_pos", when(~clears_time, heading_pos(col("picked"))))
        .filter(clears_time | col("col_pos").isNotNull())
    )
    return deduplicate_selections(
        valid_changes.select("table_id", "selector", "change.*", "col_pos")
    )


def deduplicate_selections(selections: DataFrame) -> DataFrame:
    """Keep the latest selection per table and selector."""
    latest = F.max(struct("changed_at", "change_id", "col_pos"))
    return (
        selections.groupBy("table_id", "selector")
        .agg(latest.alias("pick"))
        .select("table_id", "selector", "pick.*")
    )


def apply_selections(roles: DataFrame, selections: DataFrame) -> DataFrame:
    """Override the default column positions in ``roles`` with the user's selections."""
    selection_map = expr(
        "map_from_entries(collect_list(struct(selector, col_pos))) AS picks"
    )
    overrides = {
        f"{selector}_pos": expr(
            f"if(map_contains_key(picks, '{selector}'), picks['{selector}'], {selector}_pos)"
        )
        for selector in SELECTORS
    }
    return (
        roles.join(
            selections.groupBy("table_id").agg(selection_map), "table_id", "left"
        )
        .withColumns(overrides)
        .drop("picks")
    )
