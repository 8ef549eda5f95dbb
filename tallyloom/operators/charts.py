"""Compute data for a list of bar, line and pie charts from one typed table.

Chart data is a long-format table of points: ``chart_pos``, ``kind`` and ``title`` identify the chart,
``series_pos`` and ``series`` its measure, and ``pos``, ``label``, ``value`` and ``pct`` describe the point.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched, zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, inline, lit, when

from tallyloom.functions.aggregates import pie_total, share, sum_columns, pie_total_agg
from tallyloom.functions.columns import (
    to_double_array,
    column,
    typed_literal,
    replace_nan_with_null,
    numeric_columns,
    slots,
)
from tallyloom.operators.series import (
    aggregate_by_each_key,
    slot_label,
    key_slots_by_type,
)
from tallyloom.operators.windows import (
    group_min,
    group_sum,
    with_group_windows,
    position,
)
from tallyloom.specs import BAD_PIE, DEFAULT_CHART_TITLE, ChartSpec
from tallyloom.staging import stage

POINT_COLUMNS = {
    "chart_pos": "int",
    "series_pos": "int",
    "pos": "bigint",
    "kind": "string",
    "title": "string",
    "series": "string",
    "label": "string",
    "value": "double",
    "pct": "double",
}

# Specs are embedded in the query plan, so a stored list of them is evaluated in batches of this size.
SPECS_PER_BAND = 2_000

_CHART_FIELDS = "chart_pos int, kind string, title string"
_OUTCOMES_TYPE = f"array<struct<{_CHART_FIELDS}, error string, pie_no int>>"
_SERIES_TYPE = f"array<struct<{_CHART_FIELDS}, series_pos int, series string, sum_no int, pie_no int>>"


class Charts(NamedTuple):
    """``outcomes`` has one row per chart with its ``error``, if any; ``points`` has the data of successful charts."""

    outcomes: DataFrame
    points: DataFrame

    def points_and_errors(self) -> DataFrame:
        """Return the points, plus one row at position 0 for each failed chart."""
        failed_df = self.outcomes.filter("error IS NOT NULL").selectExpr(
            "*", "0 AS series_pos", "0L AS pos"
        )
        return self.points.unionByName(failed_df, allowMissingColumns=True)


def compute_stored_charts(df: DataFrame, specs_df: DataFrame, order: str) -> Charts:
    """Compute grouped charts for a spec table of any size. Each batch of specs takes one pass over ``df``."""
    specs = (
        ChartSpec.from_row(row.asDict())
        for row in specs_df.orderBy(column(order)).toLocalIterator()
    )
    batch_results = [
        ChartList(df, batch, start=i * SPECS_PER_BAND + 1).grouped()
        for i, batch in enumerate(batched(specs, SPECS_PER_BAND))
    ] or [ChartList(df, []).grouped()]
    return Charts(*(reduce(DataFrame.union, dfs) for dfs in zip(*batch_results)))


class ChartList:
    """Chart specs validated against a table's schema and computed together in a single pass.

    The table is projected to the distinct key and measure columns that the specs use. Rows are
    exploded into one point per series only in the last step, using a literal array that maps each
    series to its key, measure and pie. For grouped charts, each key sums only the measures charted
    against it, and ``sum_no`` is a measure's index among those.
    """

    def __init__(
        self,
        df: DataFrame,
        specs: Sequence[ChartSpec],
        untitled: str = DEFAULT_CHART_TITLE + " {}",
        start: int = 1,
    ):
        errors = [spec.error(df.columns, numeric_columns(df)) for spec in specs]
        valid_specs = [spec for spec, error in zip(specs, errors) if error is None]
        keys = list(dict.fromkeys(spec.key for spec in valid_specs))
        measures = list(
            dict.fromkeys(name for spec in valid_specs for name in spec.measures)
        )
        key_slots = slots("key", keys)
        measure_slots = slots("measure", measures, "double")

        self._rows = replace_nan_with_null(df.withColumns(key_slots | measure_slots))
        self._keys = list(key_slots)
        self._measures = list(measure_slots)
        self._outcomes: list[dict] = []
        self._series: list[dict] = []
        self._summed: list[list[str]] = [[] for _ in keys]
        self._pies: dict[tuple[int, str], int] = {}
        for chart_pos, (spec, error) in enumerate(zip(specs, errors), start):
            title = untitled.format(chart_pos) if spec.title is None else spec.title
            chart = {
                "chart_pos": chart_pos,
                "kind": spec.kind,
                "title": title,
                "error": error,
            }
            self._outcomes.append(chart)
            if error is None:
                self._add_series(chart, keys.index(spec.key), spec.measures, measures)

    def sums(self, within: Sequence[str] = ()) -> DataFrame:
        """Group by each key and sum its measures in a single aggregation. Supports streaming DataFrames."""
        if not self._series:
            raise ValueError("None of the chart specs fits the table.")
        sum_inputs = dict(
            zip(self._sum_names(), zip_longest(*self._summed, fillvalue="NULL"))
        )
        return aggregate_by_each_key(
            self._rows, within, self._keys, *sum_columns(*sum_inputs), **sum_inputs
        )

    def points(self, sums_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Convert `sums` output to points, ranked by key in its original type. Invalid pies have a null ``pct``."""
        slot_names = list(key_slots_by_type(self._rows, self._keys).values())
        pie_sum_names = self._sliced_sums()
        window_aggs = {"pos": position()}
        for name in pie_sum_names.values():
            window_aggs |= {
                f"sum{name}": group_sum(name),
                f"min{name}": group_min(name),
            }
        ranked_df = with_group_windows(
            stage(sums_df), [*within, "key_no"], slot_names, **window_aggs
        )
        pie_totals = _to_dense_array(
            {
                sum_no: pie_total(col(f"sum{name}"), col(f"min{name}"))
                for sum_no, name in pie_sum_names.items()
            }
        )
        series_by_key = [
            [series for series in self._series if series["key_no"] == key_no]
            for key_no in range(len(self._keys))
        ]
        key_series = get(
            typed_literal(series_by_key, f"array<{_SERIES_TYPE}>"), "key_no"
        )
        labelled_df = ranked_df.select(
            "*", slot_label(slot_names).alias("label"), inline(key_series)
        )
        points_df = labelled_df.withColumn(
            "value", get(to_double_array(self._sum_names()), "sum_no")
        )
        denominator = when(col("kind") == "pie", get(pie_totals, "sum_no"))
        return _with_share(points_df, denominator).select(*within, *POINT_COLUMNS)

    def grouped(self) -> Charts:
        """Compute one point per measure and distinct key. Null keys are excluded, including from pie totals."""
        if not self._series:
            return self._only_failures()
        sums_df = stage(self.sums())
        key_totals = _to_dense_array(
            {
                sum_no: pie_total_agg(name)
                for sum_no, name in self._sliced_sums().items()
            }
        )
        key_totals_df = sums_df.groupBy("key_no").agg(key_totals.alias("own"))
        totals_map_df = key_totals_df.selectExpr(
            "map_from_entries(collect_list(struct(key_no, own))) AS by_key"
        )
        pie_totals = [
            expr(f"by_key[{key_no}][{self._summed[key_no].index(measure)}]")
            for key_no, measure in self._pies
        ]
        outcomes_df = self._outcomes_given(
            totals_map_df.select(_double_array(pie_totals).alias("wholes"))
        )
        return Charts(
            outcomes_df, self.points(sums_df).filter("kind != 'pie' OR pct IS NOT NULL")
        )

    def ungrouped(self, order: str) -> Charts:
        """Compute one point per measure and row, in source order. Duplicate and null labels stay separate points."""
        if not self._series:
            return self._only_failures()
        rows_df = self._rows.select(
            column(order).alias("_order"), *self._keys, *self._measures
        )
        pie_totals_df = stage(
            rows_df.agg(
                _double_array(
                    [pie_total_agg(measure) for _, measure in self._pies]
                ).alias("wholes")
            )
        )
        stack_args = ", ".join(
            f"{series_no}, string({self._keys[series['key_no']]}), {self._summed[series['key_no']][series['sum_no']]}"
            for series_no, series in enumerate(self._series)
        )
        stack_expr = (
            f"stack({len(self._series)}, {stack_args}) AS (series_no, label, value)"
        )
        unpivoted_df = with_group_windows(
            rows_df, [], ["_order"], pos=position()
        ).selectExpr("pos", stack_expr)
        series_df = unpivoted_df.withColumn(
            "own", get(typed_literal(self._series, _SERIES_TYPE), "series_no")
        ).select("*", "own.*")
        points_df = _with_share(series_df, get(pie_totals_df.scalar(), "pie_no"))
        valid_df = points_df.filter("kind != 'pie' OR whole IS NOT NULL")
        return Charts(
            self._outcomes_given(pie_totals_df), valid_df.select(*POINT_COLUMNS)
        )

    def _add_series(
        self,
        chart: dict,
        key_no: int,
        measure_names: Sequence[str],
        all_measures: Sequence[str],
    ) -> None:
        key_measures = self._summed[key_no]
        for series_pos, name in enumerate(measure_names, 1):
            measure = self._measures[all_measures.index(name)]
            if measure not in key_measures:
                key_measures.append(measure)
            if chart["kind"] == "pie":
                chart["pie_no"] = self._pies.setdefault(
                    (key_no, measure), len(self._pies)
                )
            indices = {"key_no": key_no, "sum_no": key_measures.index(measure)}
            self._series.append(
                chart | indices | {"series_pos": series_pos, "series": name}
            )

    def _sum_names(self) -> list[str]:
        return [f"_sum_{sum_no}" for sum_no in range(max(map(len, self._summed)))]

    def _sliced_sums(self) -> dict[int, str]:
        """Return the names of the sum columns used by pie charts, keyed by ``sum_no``."""
        names = self._sum_names()
        return {
            series["sum_no"]: names[series["sum_no"]]
            for series in self._series
            if series["kind"] == "pie"
        }

    def _outcomes_given(self, pie_totals_df: DataFrame) -> DataFrame:
        """Build the chart outcomes from a single-row DataFrame whose ``wholes`` column holds the pie totals."""
        charts_df = pie_totals_df.select(
            "wholes", inline(typed_literal(self._outcomes, _OUTCOMES_TYPE))
        )
        error_expr = f"if(pie_no IS NOT NULL AND wholes[pie_no] IS NULL, '{BAD_PIE}', error) AS error"
        return charts_df.selectExpr("chart_pos", "kind", "title", error_expr)

    def _only_failures(self) -> Charts:
        single_row_df = self._rows.sparkSession.range(1)
        empty_totals_df = single_row_df.select(_double_array([]).alias("wholes"))
        return Charts(
            self._outcomes_given(empty_totals_df),
            _empty_frame(single_row_df, POINT_COLUMNS),
        )


def _with_share(points_df: DataFrame, denominator: Column) -> DataFrame:
    return points_df.withColumn("whole", denominator).withColumn(
        "pct", share(col("value"), col("whole"))
    )


def _to_dense_array(values: Mapping[int, Column]) -> Column:
    return _double_array(
        [values.get(i, lit(None)) for i in range(max(values, default=-1) + 1)]
    )


def _double_array(values: list[Column]) -> Column:
    return array(*values).cast("array<double>")


def _empty_frame(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    return df.limit(0).selectExpr(
        *(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
    )
