"""One report per distinct value of a column, all computed in shared scans of the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyloom.functions.aggregates import row_count
from tallyloom.functions.columns import column
from tallyloom.operators.charts import ChartList
from tallyloom.operators.profile import numeric_stats, unpivot_statistics
from tallyloom.sinks.store import Store
from tallyloom.specs import ChartSpec
from tallyloom.staging import staging_scope


@staging_scope()
def publish_branch_reports(
    table: DataFrame,
    order: str,
    branch: str,
    measures: Sequence[str],
    specs: Sequence[ChartSpec],
    folder: str,
) -> Store:
    """Write each branch's ``Figures`` (statistics and chart points) and source ``Rows``, then a ``Manifest``.

    The datasets are bucketed by branch, so ``store.read_key(name, branch, value)`` reads a single
    report. Partitioning the output by branch would produce millions of small files and one heavily skewed task.
    """
    store = Store(table.sparkSession, folder)
    branch_rows_df = table.filter(column(branch).isNotNull())
    store.write(
        {
            "Figures": lambda: store.by_key(
                _compute_branch_metrics(branch_rows_df, branch, measures, specs),
                branch,
                "section",
                "series",
                "pos",
            ),
            "Rows": store.by_key(branch_rows_df, branch, order),
        }
    )
    return store.write(
        {"Manifest": store.read("Rows").groupBy(branch).agg(row_count())}
    ).commit()


def _compute_branch_metrics(
    df: DataFrame, branch: str, measures: Sequence[str], specs: Sequence[ChartSpec]
) -> DataFrame:
    charts = ChartList(df, specs)
    points_df = charts.points(charts.sums([branch]), [branch])
    chart_metrics_df = points_df.selectExpr(
        branch, "kind AS section", "series", "pos", "label", "value", "pct"
    )
    stats_df = unpivot_statistics(numeric_stats(df, measures, within=[branch]), branch)
    return chart_metrics_df.unionByName(
        stats_df.withColumnRenamed("name", "series"), allowMissingColumns=True
    )
