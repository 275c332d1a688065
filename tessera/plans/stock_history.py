"""Daily bars through time: what was known on each day, moving figures, and tickers that move alike.

Every job first reduces the bars to at most one row for each ticker and day. A ticker then has as many
rows as the calendar has days, however large the table is, so its days fit into one window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.versions import latest_version
from tessera.plans.stock import CURRENT_BARS_SQL, current_bars, raw_bars

_BLOCK = 256  # tickers in a block of the correlation matrix, on average


def bars_as_known(bars: DataFrame) -> DataFrame:
    """For every ticker and trading day ``as_of``, the newest bar that had arrived by that day's end,
    in the version of that time.

    Later revisions and later bars change nothing in a row, so tests on past prices can't look ahead.
    Trading days are all dates of the table; days before a ticker's first arrival have no row.
    """
    columns = [c for c in bars.columns if c not in ("ticker", "Date", "loaded_at")]
    span = bars.agg(F.min("Date"), F.max("Date")).first()
    first, last = (F.lit(d).cast("date") for d in span)
    # Of all that arrived on a day, only the newest version of the newest bar can ever be the answer.
    arrived = bars.withColumn("known", F.to_date("loaded_at")).withColumn("newest", F.struct("Date", "loaded_at"))
    daily = latest_version(arrived, ["ticker", "known"], "newest")
    days = Window.partitionBy("ticker").orderBy("known")
    until_now = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = daily.select(
        "ticker",
        F.greatest("known", first).alias("since"),
        F.coalesce(F.date_sub(F.lead("known").over(days), 1), last).alias("until"),
        F.max(F.struct("Date", "loaded_at", *columns)).over(until_now).alias("bar"),
    )
    calendar = bars.select(F.col("Date").alias("as_of")).distinct()
    lasting = states.where("since <= until").withColumn("as_of", F.explode(F.sequence("since", "until")))
    return lasting.join(calendar, "as_of").select("ticker", "as_of", "bar.Date", *(f"bar.{c}" for c in columns), "bar.loaded_at")


def stock_bars_as_known(spark: SparkSession, root: str) -> DataFrame:
    """The bars as they were known on any given day."""
    return bars_as_known(raw_bars(spark, root).select(
        "ticker", "Date", "Open", "High", "Low", "Close", "Volume", "AdjClose", "loaded_at"
    ))


STOCK_BARS_AS_KNOWN_SQL = """
SELECT ticker, as_of, Date, Open, High, Low, Close, Volume, AdjClose, loaded_at
FROM (SELECT DISTINCT Date AS as_of FROM stock_bars) JOIN stock_bars ON loaded_at < as_of + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY ticker, as_of ORDER BY Date DESC, loaded_at DESC) = 1
"""


def _finite(x: Column) -> Column:
    """The number, or null if it is NaN or infinite."""
    return F.when(F.abs(x) < float("inf"), x)  # NaN is above infinity here


def moving_figures(bars: DataFrame, days: int = 30) -> DataFrame:
    """Per current bar, the mean and deviation of its ticker's AdjClose over the last ``days`` calendar days.

    The bar's own day is the last of them. Prices that aren't finite numbers are left out; ``prices``
    says how many are left.
    """
    current = current_bars(bars.select("ticker", "Date", "AdjClose", "loaded_at"))
    window = Window.partitionBy("ticker").orderBy(F.unix_date("Date")).rangeBetween(1 - days, 0)
    price = _finite(F.col("AdjClose"))
    return current.select(
        "ticker", "Date", "AdjClose",
        F.count(price).over(window).alias("prices"),
        F.avg(price).over(window).alias("moving_mean"),
        F.stddev_samp(price).over(window).alias("moving_stddev"),
    )


def stock_moving_figures(spark: SparkSession, root: str) -> DataFrame:
    """Moving mean and deviation of every ticker's price over 30 calendar days."""
    return moving_figures(raw_bars(spark, root))


STOCK_MOVING_FIGURES_SQL = f"""
WITH cur AS (SELECT *, CASE WHEN isfinite(AdjClose) THEN AdjClose END AS price FROM ({CURRENT_BARS_SQL}))
SELECT ticker, Date, AdjClose, count(price) OVER w AS prices, avg(price) OVER w AS moving_mean,
       stddev_samp(price) OVER w AS moving_stddev
FROM cur WINDOW w AS (PARTITION BY ticker ORDER BY Date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""


def _correlations(days: list[np.ndarray], moves: list[np.ndarray], least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of shared days of every two series; NaN where they can't be compared."""
    calendar, at = np.unique(np.concatenate(days), return_inverse=True)
    series = np.repeat(np.arange(len(days)), [len(d) for d in days])
    there, move = np.zeros((2, len(days), len(calendar)))
    there[series, at] = 1
    # Moved by its own mean, a series loses no digits in the sums of squares.
    move[series, at] = np.concatenate([m - m.mean() for m in moves])
    shared = there @ there.T
    total, squares = move @ there.T, move**2 @ there.T
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = squares - total**2 / shared
        found = (move @ move.T - total * total.T / shared) / np.sqrt(spread * spread.T)
        # Rounding leaves a constant series a tiny spread, so series that are nearly constant are compared day by day.
        doubtful = (spread <= 1e-9 * squares) & (shared >= least_days)
    for i, j in zip(*np.nonzero(doubtful)):
        both = np.isin(days[i], days[j], assume_unique=True)
        if np.ptp(moves[i][both]) == 0:
            found[i, j] = found[j, i] = np.nan
    found[shared < least_days] = np.nan
    np.fill_diagonal(found, np.nan)
    return np.round(found, 6), shared.astype(np.int64)


def closest_tickers(bars: DataFrame, k: int = 10, least_days: int = 250) -> DataFrame:
    """For each ticker the ``k`` others whose daily returns correlate most with its own.

    Tickers are dealt into blocks, and each pair of blocks is compared by matrix products in one task,
    so a task holds two blocks whatever the number of tickers. Returns come from current bars with a
    finite AdjClose above 0. Two tickers are compared if they share ``least_days`` days with returns
    and neither is constant on them. Equal correlations, at 6 decimals, go by the other ticker's name.
    """
    price = _finite(F.col("AdjClose"))
    used = current_bars(bars.select("ticker", "Date", "AdjClose", "loaded_at")).where(price > 0)
    before = F.lag("AdjClose").over(Window.partitionBy("ticker").orderBy("Date"))
    moves = used.select("ticker", F.struct(F.unix_date("Date").alias("day"), (F.col("AdjClose") / before - 1).alias("move")).alias("m"))
    series = moves.where("m.move IS NOT NULL").groupBy("ticker").agg(F.sort_array(F.collect_list("m")).alias("m"))
    blocks = bars.select("ticker").distinct().count() // _BLOCK + 1
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    dealt = series.where(F.size("m") >= least_days).select(
        "ticker", F.col("m.day").alias("days"), F.col("m.move").alias("moves"), own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"),
    ).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(rows: pa.Table) -> pa.Table:
        name, own = rows["ticker"].to_pylist(), rows["own"].to_numpy()
        days, moves = ([np.array(x) for x in rows[c].to_pylist()] for c in ("days", "moves"))
        found, shared = _correlations(days, moves, least_days)
        if rows["low"][0] != rows["high"][0]:
            found[own[:, None] == own] = np.nan  # pairs within a block have their own task
        names = np.argsort(np.argsort(np.array([n.encode() for n in name], object)))
        out = []
        for i, row in enumerate(found):
            others = np.flatnonzero(~np.isnan(row))
            best = others[np.lexsort((names[others], -row[others]))][:k]
            out += [(name[i], name[j], float(row[j]), int(shared[i, j])) for j in best]
        columns = zip(*out) if out else [()] * 4
        types = (pa.string(), pa.string(), pa.float64(), pa.int64())
        return pa.table(dict(zip(("ticker", "other_ticker", "correlation", "shared_days"), map(pa.array, columns, types))))

    found = dealt.drop("other").groupBy("low", "high").applyInArrow(
        compare, "ticker string, other_ticker string, correlation double, shared_days long"
    )
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "other_ticker"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "ticker", "rank", "other_ticker", "correlation", "shared_days"
    )


def stock_closest_tickers(spark: SparkSession, root: str) -> DataFrame:
    """The ten tickers whose returns move most closely with each ticker's."""
    return closest_tickers(raw_bars(spark, root))


STOCK_CLOSEST_TICKERS_SQL = f"""
WITH moves AS (
  SELECT ticker, Date, AdjClose / lag(AdjClose) OVER (PARTITION BY ticker ORDER BY Date) - 1 AS move
  FROM ({CURRENT_BARS_SQL}) WHERE AdjClose > 0 AND isfinite(AdjClose)),
pairs AS (
  SELECT a.ticker, b.ticker AS other_ticker, round(corr(a.move, b.move), 6) AS correlation, count(*) AS shared_days
  FROM moves a JOIN moves b ON a.Date = b.Date AND a.ticker <> b.ticker
  WHERE a.move IS NOT NULL AND b.move IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 250 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move))
SELECT ticker, CAST(row_number() OVER w AS INTEGER) AS rank, other_ticker, correlation, shared_days
FROM pairs WINDOW w AS (PARTITION BY ticker ORDER BY correlation DESC, other_ticker)
QUALIFY row_number() OVER w <= 10
"""


def momentum_backtest(bars: DataFrame, months: int = 12, share: int = 10) -> DataFrame:
    """Hold, each month, the best one in ``share`` of tickers by their rise over the ``months`` before.

    One row per month with candidates: how many there are and are picked, the mean return of the picks
    and of all candidates in that month, and the value of one unit held in picks since the first row.
    A ticker without a price in the month returns 0. Prices are the last of each month.
    """
    used = current_bars(bars.select("ticker", "Date", "AdjClose", "loaded_at")).where(_finite(F.col("AdjClose")) > 0)
    month = (F.year("Date") * 12 + F.month("Date") - 1).alias("month")
    prices = used.groupBy("ticker", month).agg(F.max_by("AdjClose", "Date").alias("price"))
    traded = prices.select("month").distinct()
    by_month = Window.partitionBy("ticker").orderBy("month")
    # Seen from the month before the one held.
    seen = prices.select(
        "ticker", (F.col("month") + 1).alias("month"), "price",
        F.max("price").over(by_month.rangeBetween(-months, -months)).alias("earlier"),
        F.max("price").over(by_month.rangeBetween(1, 1)).alias("later"),
    ).where("earlier IS NOT NULL").join(traded, "month", "left_semi")
    best = F.row_number().over(Window.partitionBy("month").orderBy(F.desc(F.col("price") / F.col("earlier")), "ticker"))
    sizes = seen.groupBy("month").agg(F.count(F.lit(1)).alias("candidates"))
    held = seen.withColumn("place", best).join(sizes, "month").withColumns({
        "picked": (F.col("place") - 1) * share < F.col("candidates"),
        "gain": F.coalesce(F.col("later") / F.col("price") - 1, F.lit(0.0)),
    })
    monthly = held.groupBy("month", "candidates").agg(
        F.count_if("picked").alias("picks"),
        F.avg(F.when(F.col("picked"), F.col("gain"))).alias("picks_return"),
        F.avg("gain").alias("market_return"),
    )
    start = F.make_date((F.floor(F.col("month") / 12)).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    value = F.product(1 + F.col("picks_return")).over(Window.orderBy("month"))  # one row a month
    return monthly.select(start.alias("month_start"), "candidates", "picks", "picks_return", "market_return", value.alias("picks_value"))


def stock_momentum_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returns of the tenth of tickers that rose most over twelve months, beside all tickers."""
    return momentum_backtest(raw_bars(spark, root))


STOCK_MOMENTUM_BACKTEST_SQL = f"""
WITH prices AS (
  SELECT ticker, date_trunc('month', Date)::DATE AS month, arg_max(AdjClose, Date) AS price
  FROM ({CURRENT_BARS_SQL}) WHERE AdjClose > 0 AND isfinite(AdjClose) GROUP BY 1, 2),
held AS (
  SELECT m.month, p.ticker, p.price / e.price AS rise, coalesce(n.price / p.price - 1, 0) AS gain
  FROM (SELECT DISTINCT month FROM prices) m
  JOIN prices p ON p.month = m.month - INTERVAL 1 MONTH
  JOIN prices e ON e.ticker = p.ticker AND e.month = m.month - INTERVAL 13 MONTH
  LEFT JOIN prices n ON n.ticker = p.ticker AND n.month = m.month),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY rise DESC, ticker)
            <= ceil(count(*) OVER (PARTITION BY month) / 10) AS picked FROM held),
monthly AS (
  SELECT month, count(*) AS candidates, count(*) FILTER (picked) AS picks,
         avg(gain) FILTER (picked) AS picks_return, avg(gain) AS market_return
  FROM ranked GROUP BY 1)
SELECT month AS month_start, candidates, picks, picks_return, market_return,
       product(1 + picks_return) OVER (ORDER BY month) AS picks_value
FROM monthly
"""
