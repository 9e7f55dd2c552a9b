"""Column names: checked removal, and marks that keep several sites' columns apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """``df`` without ``cols``; raises ``KeyError`` naming any column that is absent."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*cols)


def marked_names(names: Column, label: Column, keep: Column) -> Column:
    """An array of column names with ``_<label>`` after each that is not in the array ``keep``."""
    return F.transform(names, lambda n: F.when(F.array_contains(keep, n), n).otherwise(F.concat(n, F.lit("_"), label.cast("string"))))
