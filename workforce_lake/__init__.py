"""Workforce lake: HR landing files to a bronze/silver/gold Parquet lake, and the attrition,
pay, attendance and data-quality reports built on it, all as Spark DataFrame plans."""

__version__ = "0.1.0"
