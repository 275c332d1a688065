"""Exploratory operators: profile, project, filter, describe, calendar aggregates, top rows.

All return lazy DataFrames. Aggregates run as one scan with partial aggregation before the
shuffle, so a key holding a large share of the rows is combined inside each task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tessera.functions.columns import guarded_corr, safe_ratio


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark type name, non-null count.

    The counts come from a single aggregate over the table; NaN counts as a value.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count(_q(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select named columns."""
    return df.select(*[_q(c) for c in cols])


def first_columns(df: DataFrame, n: int = 5) -> DataFrame:
    """Select the first ``n`` columns by position."""
    return project(df, df.columns[:n])


def ratio_column(df: DataFrame, num: str, den: str, name: str = "HV Ratio") -> DataFrame:
    """Append ``num / den``; a null side or a zero divisor gives null instead of failing."""
    return df.withColumn(name, safe_ratio(_q(num), _q(den)))


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep rows matching a predicate (SQL text or a Column); null never matches."""
    return df.filter(predicate)


def describe(
    df: DataFrame, cols: Sequence[str] | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Summary per column (and per ``keys`` group): n, mean, stddev, min, max.

    Without ``cols`` every number and text column is described. mean and stddev are doubles, null
    for text; stddev is the sample deviation (null for n < 2); all but n are null when n = 0. min
    and max are doubles, or text once a text column is among those described. One aggregate
    computes every column; the small result is then turned into one row per column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if cols is None:
        cols = [c for c, t in types.items() if isinstance(t, (NumericType, StringType)) and c not in keys]
    texts = {c for c in cols if isinstance(types[c], StringType)}
    bound = "string" if texts else "double"
    aggs = []
    for i, c in enumerate(cols):
        number = F.lit(None).cast("double") if c in texts else _q(c).cast("double")
        aggs += [
            F.count(_q(c)).alias(f"n{i}"),
            F.avg(number).alias(f"mean{i}"),
            F.stddev_samp(number).alias(f"sd{i}"),
            F.min(_q(c)).cast(bound).alias(f"min{i}"),
            F.max(_q(c)).cast(bound).alias(f"max{i}"),
        ]
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return grouped.select(*keys, F.inline(F.array(*rows)))


def min_max(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Smallest and largest non-null value of ``col`` (per ``keys``)."""
    aggs = [F.min(_q(col)).alias(f"min_{col.lower()}"), F.max(_q(col)).alias(f"max_{col.lower()}")]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def count_where(
    df: DataFrame, predicate: Column, keys: Sequence[str] = (), name: str = "n"
) -> DataFrame:
    """Rows matching ``predicate`` (per ``keys``); groups without a match count 0."""
    agg = F.count_if(F.coalesce(predicate, F.lit(False))).alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def percent_where(
    df: DataFrame, predicate: Column, keys: Sequence[str] = (), name: str = "pct"
) -> DataFrame:
    """100 * matching rows / all rows, in one scan; rows where the predicate is null count in
    the denominator only."""
    hits = F.count_if(F.coalesce(predicate, F.lit(False)))
    pct = F.try_divide(hits.cast("double"), F.count(F.lit(1)).cast("double")) * 100
    agg = pct.alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def pearson_corr(
    df: DataFrame, a: str, b: str, keys: Sequence[str] = (), name: str = "corr"
) -> DataFrame:
    """Pearson correlation of ``a`` and ``b`` (per ``keys``); null for fewer than two complete
    rows or a constant side."""
    agg = guarded_corr(_q(a), _q(b)).alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def group_max(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Greatest non-null ``col`` per group."""
    return df.groupBy(*keys).agg(F.max(_q(col)).alias(name or f"max_{col.lower()}"))


def yearly_max(
    df: DataFrame, date: str, col: str, keys: Sequence[str] = (), name: str | None = None
) -> DataFrame:
    """Greatest non-null ``col`` per calendar year of ``date`` (and per ``keys``)."""
    return group_max(df.withColumn("year", F.year(_q(date)).cast("int")), [*keys, "year"], col, name)


def monthly_avg(
    df: DataFrame, date: str, col: str, keys: Sequence[str] = (), name: str | None = None
) -> DataFrame:
    """Mean of ``col`` per calendar month number, pooling the same month across years."""
    month = F.month(_q(date)).cast("int").alias("month")
    mean = F.avg(_q(col))
    return df.groupBy(*keys, month).agg(mean.alias(name or f"avg_{col.lower()}"))


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort on several keys, nulls first (a range-partitioned sort)."""
    return df.orderBy(*[_q(k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` this is a top-k (each task keeps only its best
    ``n`` rows before anything moves), and it is deterministic when the order is total."""
    if order_by:
        df = sort_rows(df, order_by)
    return df.limit(n)


def peak_rows(
    df: DataFrame,
    col: str,
    tie_break: Sequence[str],
    keys: Sequence[str] = (),
    k: int = 1,
) -> DataFrame:
    """Per ``keys``, the ``k`` rows with the greatest non-null ``col``; ties go to the smallest
    ``tie_break`` values.

    ``row_number() <= k`` lets the optimizer keep only k rows per group inside each task before
    the shuffle, so even a group holding most of the table moves k rows per task.
    """
    order = [_q(col).desc()] + [_q(t).asc() for t in tie_break]
    nonnull = df.filter(_q(col).isNotNull())
    if not keys:
        return nonnull.orderBy(*order).limit(k)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        nonnull.withColumn("__peak_rank", F.row_number().over(w))
        .filter(F.col("__peak_rank") <= k)
        .drop("__peak_rank")
    )
