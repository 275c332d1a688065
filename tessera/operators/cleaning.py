"""Cleaning and recoding: per-row column expressions, no shuffles.

Everything is written as ``select`` expressions rather than typed row maps, so the optimizer
still prunes columns and pushes filters through the cleaning step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import recode_outcome


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column."""
    return df.withColumnRenamed(old, new)


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, int], out: str | None = None):
    """Replace exact text values by integer codes; any other text becomes the integer it spells
    (a plain integer literal) or null. Never fails on bad text."""
    return df.withColumn(out or col, recode_outcome(col, dict(mapping)))


def cast_column(df: DataFrame, col: str, to: str, out: str | None = None) -> DataFrame:
    """Cast a column; input that does not convert becomes null instead of failing."""
    return df.withColumn(out or col, F.col(col).try_cast(to))


def fill_nulls(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace null measurements by ``value`` and keep the row; NaN is left as it is."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def category_code(col: str, mapping: Mapping[str, float], default: float) -> Column:
    """Exact, case- and space-sensitive text match to a numeric code; anything else, null
    included, gets ``default``."""
    c = F.col(col)
    expr = None
    for text, code in mapping.items():
        cond = c == F.lit(text)
        expr = F.when(cond, F.lit(float(code))) if expr is None else expr.when(cond, F.lit(float(code)))
    return F.coalesce(expr, F.lit(float(default))) if expr is not None else F.lit(float(default))


def encode_category(
    df: DataFrame,
    col: str,
    mapping: Mapping[str, float],
    default: float = 3.0,
    out: str | None = None,
) -> DataFrame:
    """Replace text categories by numeric codes (exact match); anything else gets ``default``."""
    return df.withColumn(out or col, category_code(col, mapping, default))


def clean_records(
    df: DataFrame,
    keep: Sequence[str],
    numeric: Sequence[str],
    label: str,
    mapping: Mapping[str, float],
    default: float,
    out: str,
) -> DataFrame:
    """Map each nullable record to an all-double, non-null record: ``numeric`` nulls to 0 and
    the ``label`` text to its code in ``out``."""
    coded = encode_category(fill_nulls(df, numeric), label, mapping, default, out)
    return coded.select(*keep, *numeric, out)


def binary_code(col: str, zero: int = 1, one: int = 2) -> Column:
    """Codes ``zero`` and ``one`` become 0 and 1 in one expression, so no row keeps its old code;
    other codes pass through and null stays null."""
    c = F.col(col)
    return F.when(c == zero, F.lit(0)).when(c == one, F.lit(1)).otherwise(c)


def binarize_label(
    df: DataFrame, col: str, zero: int = 1, one: int = 2, out: str | None = None
) -> DataFrame:
    """Map label codes {zero, one} to {0, 1} in place (or into ``out``)."""
    return df.withColumn(out or col, binary_code(col, zero, one))


def quarantine_split(df: DataFrame, reason: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows once, partitioned into a clean table (``reason`` null) and a quarantine
    table (with its reason), under ``path``; returns both, read from storage.

    One pass over the input writes both parts, and each part is a readable table folder of
    its own (``status=clean`` and ``status=quarantine``).
    """
    status = F.when(reason.isNull(), "clean").otherwise("quarantine").alias("status")
    tagged = df.select("*", reason.alias("reason"), status)
    tagged.write.mode("overwrite").partitionBy("status").parquet(path)
    # Reading with the schema works even when a part (or the input) is empty; the status
    # filter prunes to one partition folder.
    stored = df.sparkSession.read.schema(tagged.schema).parquet(path)
    clean = stored.filter(F.col("status") == "clean").drop("reason", "status")
    quarantine = stored.filter(F.col("status") == "quarantine").drop("status")
    return clean, quarantine
