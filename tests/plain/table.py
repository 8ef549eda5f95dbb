"""In-memory table of string cells, with reference implementations of the report calculations."""

import re

from tests.plain import grouped, text


class Table:
    def __init__(self, headings, rows):
        self.headings = list(headings)
        self.rows = [text.pad_cells(row, len(headings)) for row in rows]
        self.columns = [
            [row[col_idx] for row in self.rows] for col_idx in range(len(headings))
        ]
        self.numeric = [
            col_idx
            for col_idx, cells in enumerate(self.columns)
            if text.is_numeric(cells)
        ]
        self.number_like = [
            col_idx
            for col_idx, cells in enumerate(self.columns)
            if text.is_number_like(cells)
        ]

    def kept(self):
        return Table(self.headings, filter(any, self.rows))

    def find(self, name):
        return (
            self.headings.index(name)
            if name is not None and name in self.headings
            else None
        )

    def default_roles(self):
        n_cols = len(self.headings)
        is_time_column = re.compile(
            "date|month|week|day|year|period", re.IGNORECASE | re.ASCII
        ).search
        return {
            "category": next(
                (
                    col_idx
                    for col_idx in range(n_cols)
                    if col_idx not in self.number_like
                ),
                0,
            ),
            "value": next(iter(self.number_like), n_cols - 1),
            "time": next(
                (
                    col_idx
                    for col_idx, name in enumerate(self.headings)
                    if is_time_column(name or "")
                ),
                None,
            ),
        }

    def amount(self, row, roles):
        return text.lenient(row[roles["value"]]) or 0.0

    def totals(self, roles):
        """Return (label, row count, sum) for each category, in order of first appearance."""
        groups = grouped(self.rows, lambda row: row[roles["category"]] or "(blank)")
        return [
            (label, len(rows), sum(self.amount(row, roles) for row in rows))
            for label, rows in groups.items()
        ]

    def trend(self, roles):
        def get_label(pos, row):
            return (
                (row[roles["category"]] or f"#{pos}")
                if roles["time"] is None
                else (row[roles["time"]] or None)
            )

        return [
            (pos, get_label(pos, row), self.amount(row, roles))
            for pos, row in enumerate(self.rows, 1)
        ]

    def lenient_figures(self, col_idx):
        return text.figures(text.parse_lenient_numbers(self.columns[col_idx]))

    def chart(self, spec, is_grouped):
        """Return (error, points) for a stored chart spec. Each point is (series_pos, pos, series, label, value, pct)."""
        kind = "bar" if spec.get("kind") is None else spec["kind"]
        if kind not in ("bar", "line", "pie"):
            return "unknown_type", []
        key_idx = self.find(spec.get("label_col" if kind == "pie" else "x_col"))
        value_cols = (
            (spec.get("y_cols") or [])
            if kind == "line"
            else [spec.get("value_col" if kind == "pie" else "y_col")]
        )
        if (
            key_idx is None
            or not value_cols
            or any(self.find(name) not in self.numeric for name in value_cols)
        ):
            return "bad_column", []
        points = []
        for series_pos, name in enumerate(value_cols, 1):
            pairs = [
                (text.present(row[key_idx]), text.decimal(row[self.find(name)]))
                for row in self.rows
            ]
            if is_grouped:
                cast_key = {"long": int, "double": float}.get(
                    text.inferred_type(self.columns[key_idx]), str
                )
                groups = grouped(
                    (pair for pair in pairs if pair[0]),
                    lambda pair, cast_key=cast_key: cast_key(pair[0]),
                )
                pairs = [
                    (group[0][0], sum(value or 0.0 for _, value in group))
                    for _, group in sorted(groups.items())
                ]
            percentages = (
                text.compute_percentages([value for _, value in pairs])
                if kind == "pie"
                else [None] * len(pairs)
            )
            if percentages is None:
                return "bad_pie", []
            points += [
                (series_pos, pos, name, *pair, pct)
                for pos, (pair, pct) in enumerate(zip(pairs, percentages), 1)
            ]
        return None, points
