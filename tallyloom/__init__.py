"""Tabular reporting on Spark: load tables, profile them, compute chart data and publish reports."""
