"""A model that learns from user selections which category and value columns to suggest.

The model is a table of counts, so training is a single deterministic aggregation. A column's
score is the selection rate of columns with the same heading. That rate is smoothed towards the
rate of columns with the same *shape* (cell type, and whether it is the default), which in turn
is smoothed towards a prior that favours the default column. Unseen headings therefore fall back
on their shape, and a model trained on no selections suggests the defaults.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    lower,
    when,
    zeroifnull,
)

from tallyloom.functions.cells import strip
from tallyloom.operators import lenient
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.windows import first_rows

# The prior's weight as a pseudo-count, and the prior probability that a default column is selected.
PRIOR_WEIGHT = 2.0
DEFAULT_CONFIDENCE = 0.5

_SHAPE_KEYS = ["selector", "kind", "strict_kind", "is_default"]
_HEADING_KEYS = ["selector", "word"]


def build_candidates(column_profiles: DataFrame, *keep_cols: str) -> DataFrame:
    """Build one feature row per table, selector and column from a lenient profile, for tables with retained rows."""
    roles = lenient.default_roles(column_profiles).select(
        "table_id", "category_pos", "value_pos"
    )
    candidates = column_profiles.join(roles, "table_id").selectExpr(
        "*",
        "stack(2, 'category', col_pos = category_pos, 'value', col_pos = value_pos) AS (selector, is_default)",
    )
    normalized_heading = lower(strip(coalesce("column_name", lit(""))))
    return candidates.select(
        "table_id",
        *keep_cols,
        "col_pos",
        "column_name",
        normalized_heading.alias("word"),
        *_SHAPE_KEYS,
    )


def label_candidates(candidates: DataFrame, selections: DataFrame) -> DataFrame:
    """Keep the candidates whose table and selector have a selection, and add the ``is_picked`` label."""
    selected = selections.selectExpr("table_id", "selector", "col_pos AS picked_pos")
    return candidates.join(selected, ["table_id", "selector"]).withColumn(
        "is_picked", expr("col_pos = picked_pos")
    )


def train(candidates: DataFrame, selections: DataFrame) -> DataFrame:
    """Count how often each combination of shape and heading was a candidate, and how often it was selected."""
    return (
        label_candidates(candidates, selections)
        .groupBy(*_SHAPE_KEYS, "word")
        .agg(count("*").alias("n_offered"), count_if("is_picked").alias("n_picked"))
    )


def suggest(model: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the column with the top ``score`` per table and selector. Ties prefer the default, then the leftmost."""

    def aggregate_counts(level: str, keys: list[str]) -> DataFrame:
        sums = (
            F.sum(f"n_{event}").alias(f"{level}_{event}")
            for event in ("offered", "picked")
        )
        return model.groupBy(*keys).agg(*sums)

    def smooth_rate(level: str, prior: Column) -> Column:
        n_picked = zeroifnull(f"{level}_picked")
        n_offered = zeroifnull(f"{level}_offered")
        return (n_picked + PRIOR_WEIGHT * prior) / (n_offered + PRIOR_WEIGHT)

    with_heading = lookup_join(
        candidates,
        aggregate_counts("heading", _HEADING_KEYS),
        _HEADING_KEYS,
        col("table_id"),
        "left",
    )
    # Safe to broadcast: each of the four shape features has two values, so there are at most 16 shapes.
    with_shape = with_heading.join(
        broadcast(aggregate_counts("shape", _SHAPE_KEYS)), _SHAPE_KEYS, "left"
    )
    score = smooth_rate(
        "heading",
        smooth_rate(
            "shape", when(col("is_default"), DEFAULT_CONFIDENCE).otherwise(0.0)
        ),
    )
    sort_order = [desc("score"), desc("is_default"), "col_pos"]
    top_candidates = first_rows(
        with_shape.withColumn("score", score), ["table_id", "selector"], sort_order, 1
    )
    return top_candidates.select(
        "table_id", "selector", "col_pos", "column_name", "score"
    )


def accuracy(
    suggestions: DataFrame, candidates: DataFrame, selections: DataFrame
) -> DataFrame:
    """Compute per selector the share of selected headings matched by the model and by the default baseline."""
    selection_keys = ["table_id", "selector"]
    headings = (
        label_candidates(candidates, selections)
        .groupBy(*selection_keys)
        .agg(
            expr("max(column_name) FILTER (WHERE is_picked) AS picked_name"),
            expr("max(column_name) FILTER (WHERE is_default) AS default_name"),
        )
    )
    return (
        headings.join(suggestions, selection_keys)
        .groupBy("selector")
        .agg(
            count("*").alias("n_picks"),
            expr("avg(int(column_name <=> picked_name)) AS model_share"),
            expr("avg(int(default_name <=> picked_name)) AS default_share"),
        )
    )
