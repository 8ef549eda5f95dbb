"""Compare column statistics under strict and lenient cell parsing."""

from pyspark.sql import DataFrame

from tallyloom.operators import lenient, strict
from tallyloom.operators.table_sets import TableSet


def compare_rules(table_set: TableSet) -> DataFrame:
    """Return both rules' count, total and mean, plus a ``verdict``, for each column that either treats as numeric."""
    strict_df = (
        strict.profile(table_set)
        .filter("n_not_number = 0")
        .selectExpr(
            "table_id",
            "col_pos",
            "n_values AS strict_count",
            "total AS strict_total",
            "mean AS strict_mean",
        )
    )
    lenient_df = lenient.profile(table_set).filter("n_rows > 0")
    joined_df = lenient_df.join(strict_df, ["table_id", "col_pos"], "left")
    lenient_stats = {
        "lenient_count": "n_values",
        "lenient_total": "total",
        "lenient_mean": "average",
    }
    return joined_df.filter("kind = 'numeric' OR strict_count IS NOT NULL").selectExpr(
        "table_id",
        "col_pos",
        "column_name",
        *strict_df.columns[2:],
        *(
            f"if(kind = 'numeric', {source_col}, NULL) AS {alias}"
            for alias, source_col in lenient_stats.items()
        ),
        """CASE WHEN kind != 'numeric' THEN 'strict_only'
                WHEN strict_count IS NULL THEN 'lenient_only'
                WHEN strict_count = n_values THEN 'same'
                ELSE 'differs' END AS verdict""",
    )
