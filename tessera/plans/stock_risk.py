"""Risk of each stock: how its returns vary, how they follow the market, and its deepest fall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.stock import CURRENT_BARS_SQL, current_bars, raw_bars


def risk_report(bars: DataFrame) -> DataFrame:
    """Per ticker, from its current bars with a finite AdjClose above 0: the number of returns, their
    volatility, beta against the mean return of all tickers on the same days, and the deepest fall
    from an earlier peak with the day it was first reached.

    A ticker has one current bar a day, so the rows that its window sorts grow with the calendar, not
    with the table. The market has one row a day.
    """
    price = F.col("AdjClose")
    used = current_bars(bars.select("ticker", "Date", "AdjClose", "loaded_at")).where(
        (price > 0) & (price < float("inf"))  # NaN is above infinity here
    )
    days = Window.partitionBy("ticker").orderBy("Date")
    peak = F.max(price).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moves = used.select(
        "ticker", "Date", (price / F.lag(price).over(days) - 1).alias("move"), (1 - price / peak).alias("fall")
    )
    market = moves.groupBy("Date").agg(F.avg("move").alias("market"))
    both = F.when(F.col("move").isNotNull(), F.col("market"))
    deepest = F.max(F.struct("fall", (-F.unix_date("Date")).alias("day")))  # the earliest of equal falls
    return (
        moves.join(market, "Date")
        .groupBy("ticker")
        .agg(
            F.count("move").alias("returns"),
            F.stddev_samp("move").alias("volatility"),
            F.try_divide(F.covar_samp("move", "market"), F.var_samp(both)).alias("beta"),
            deepest.alias("deepest"),
        )
        .select(
            "ticker", "returns", "volatility", "beta",
            F.col("deepest.fall").alias("max_drawdown"),
            F.date_from_unix_date(-F.col("deepest.day")).alias("trough_date"),
        )
    )


def stock_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Risk figures of every ticker."""
    return risk_report(raw_bars(spark, root))


STOCK_RISK_REPORT_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
moves AS (
  SELECT ticker, Date, AdjClose / lag(AdjClose) OVER w - 1 AS move, 1 - AdjClose / max(AdjClose) OVER w AS fall
  FROM cur WHERE AdjClose > 0 AND isfinite(AdjClose)
  WINDOW w AS (PARTITION BY ticker ORDER BY Date)),
market AS (SELECT Date, avg(move) AS market FROM moves GROUP BY 1)
SELECT ticker, count(move) AS returns, stddev_samp(move) AS volatility,
       covar_samp(move, market) / nullif(var_samp(market) FILTER (move IS NOT NULL), 0) AS beta,
       max(fall) AS max_drawdown, arg_max(Date, (fall, -epoch(Date))) AS trough_date
FROM moves JOIN market USING (Date) GROUP BY 1
"""
