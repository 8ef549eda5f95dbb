"""User-defined chart specs and report definitions."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

CHART_KINDS = ("bar", "line", "pie")
DEFAULT_REPORT_NAME = "Automated Report"

# Title for untitled charts. Configured reports append the chart number.
DEFAULT_CHART_TITLE = "Chart"

# Error codes for charts that cannot be computed.
UNKNOWN_TYPE = "unknown_type"
BAD_COLUMN = "bad_column"
BAD_PIE = "bad_pie"

# Maps chart spec keys in configs and requests to their column names in tables.
SPEC_FIELDS = {
    "type": "kind",
    "title": "title",
    "x": "x_col",
    "y": "y_col",
    "y_cols": "y_cols",
    "label": "label_col",
    "value": "value_col",
}


class NoDataWarning(UserWarning):
    """Issued when the source has no rows to report on."""


@dataclass(frozen=True)
class ChartSpec:
    """A chart of one or more measures by a key column."""

    kind: str
    key: str | None
    measures: tuple[str | None, ...]
    title: str | None = None

    @classmethod
    def from_row(cls, row: Mapping) -> "ChartSpec":
        """Build a spec from a table row. The fields holding the key and measures depend on the chart kind."""
        kind = "bar" if row.get("kind") is None else row["kind"]
        key, measures = {
            "line": (row.get("x_col"), row.get("y_cols") or ()),
            "pie": (row.get("label_col"), [row.get("value_col")]),
        }.get(kind, (row.get("x_col"), [row.get("y_col")]))
        return cls(kind, key, tuple(measures), row.get("title"))

    @classmethod
    def from_config(cls, config: Mapping) -> "ChartSpec":
        """Build a spec from a config such as ``{"type": "bar", "x": "Region", "y": "Revenue"}``."""
        return cls.from_row(
            {
                col_name: config.get(config_key)
                for config_key, col_name in SPEC_FIELDS.items()
            }
        )

    def error(
        self, columns: Collection[str], numeric_columns: Collection[str]
    ) -> str | None:
        """Validate the spec against a table's columns and return an error code, or None if it is valid."""
        if self.kind not in CHART_KINDS:
            return UNKNOWN_TYPE
        if (
            self.key not in columns
            or not self.measures
            or any(name not in numeric_columns for name in self.measures)
        ):
            return BAD_COLUMN
        return None

    def as_row(self) -> dict:
        """Serialize the spec to a table row."""
        columns = {
            "line": {"x_col": self.key, "y_cols": list(self.measures)},
            "pie": dict(zip(("label_col", "value_col"), (self.key, *self.measures))),
        }.get(self.kind, dict(zip(("x_col", "y_col"), (self.key, *self.measures))))
        return {"kind": self.kind, "title": self.title, **columns}


@dataclass(frozen=True)
class ReportSpec:
    """A report's data source, name and charts.

    If ``schema`` (column names to types) is set, the source is a folder of CSV extracts that must conform to it.
    """

    source: str
    name: str = DEFAULT_REPORT_NAME
    charts: tuple[ChartSpec, ...] = ()
    schema: Mapping[str, str] | None = None

    @classmethod
    def from_config(cls, config: Mapping) -> "ReportSpec":
        """Build a spec from a config with ``data_source`` and optional ``report_name``, ``charts`` and ``schema``."""
        name = config.get("report_name")
        charts = tuple(
            ChartSpec.from_config(chart or {}) for chart in config.get("charts") or ()
        )
        return cls(
            config["data_source"],
            DEFAULT_REPORT_NAME if name is None else name,
            charts,
            config.get("schema"),
        )


def build_default_charts(
    month: str = "Month",
    region: str = "Region",
    category: str = "Category",
    revenue: str = "Revenue",
    expenses: str = "Expenses",
) -> tuple[ChartSpec, ...]:
    """Build the charts used when an analysis specifies none, from the given column names."""
    return (
        ChartSpec("bar", region, (revenue,), "Revenue by Region"),
        ChartSpec("line", month, (revenue, expenses), "Monthly Trend"),
        ChartSpec("pie", category, (revenue,), "Revenue Distribution"),
    )
