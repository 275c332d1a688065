"""Daily price bar jobs: the exam questions on a stock's bars, answered per ticker.

Bars arrive late and some are sent again with a revised Close; the valid version of a
(ticker, Date) bar is the one loaded last. Every job below except the raw-table ones first
reduces the table to these *current bars*.

Plan shape at scale: the reduction shuffles on (ticker, Date), a key with no hot values (one
ticker may hold a third of the rows, but spread over its dates). Per-ticker answers then
aggregate with partial aggregation before a second, small shuffle of one row per ticker per
task. Nothing is broadcast and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import guarded_corr
from tessera.operators import explore
from tessera.operators.cleaning import quarantine_split
from tessera.operators.versions import latest_version
from tessera.session import work_dir
from tessera.sources.tables import read_table, write_table

BAR_KEY = ["ticker", "Date"]
PRICE_COLUMNS = ["Open", "High", "Low", "Close", "Volume", "AdjClose"]


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_bars")


def current_bars(bars: DataFrame) -> DataFrame:
    """Per (ticker, Date) the row with the latest ``loaded_at``."""
    return latest_version(bars, BAR_KEY, "loaded_at")


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_bars(raw_bars(spark, root))


# Current bars in SQL, shared by the SQL statements of the same answers below.
CURRENT_BARS_SQL = """
    SELECT * FROM stock_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, Date ORDER BY loaded_at DESC) = 1
"""


def yearly_max_high(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's highest High per calendar year."""
    return explore.yearly_max(_current(spark, root), "Date", "High", keys=["ticker"])


YEARLY_MAX_HIGH_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT ticker, CAST(year(Date) AS INTEGER) AS year, max(High) AS max_high
FROM cur GROUP BY 1, 2
"""


def monthly_avg_close(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's mean Close per month number, the same month of all years pooled."""
    return explore.monthly_avg(_current(spark, root), "Date", "Close", keys=["ticker"])


MONTHLY_AVG_CLOSE_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT ticker, CAST(month(Date) AS INTEGER) AS month, avg(Close) AS avg_close
FROM cur GROUP BY 1, 2
"""


def peak_high_day(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker the day of its highest High (earliest on ties); all-null tickers are absent."""
    peaks = explore.peak_rows(_current(spark, root), "High", ["Date"], keys=["ticker"])
    return peaks.select("ticker", F.col("Date").alias("peak_date"), F.col("High").alias("peak_high"))


PEAK_HIGH_DAY_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT ticker, Date AS peak_date, High AS peak_high FROM cur WHERE High IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY High DESC, Date) = 1
"""


def bars_sorted_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` current bars in (ticker, Date) order, all columns."""
    return explore.preview(_current(spark, root), n, order_by=BAR_KEY)


BARS_SORTED_PREVIEW_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT * FROM cur ORDER BY ticker, Date LIMIT 20
"""


def yearly_high_volume_corr(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of High and Volume per ticker and calendar year, with the number of
    complete bars it rests on."""
    cur = _current(spark, root)
    both = F.col("High").isNotNull() & F.col("Volume").isNotNull()
    year = F.year("Date").cast("int").alias("year")
    return cur.groupBy("ticker", year).agg(
        F.count_if(both).alias("n"), guarded_corr("High", "Volume").alias("corr")
    )


YEARLY_HIGH_VOLUME_CORR_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT ticker, CAST(year(Date) AS INTEGER) AS year,
       CAST(count_if(High IS NOT NULL AND Volume IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN stddev_samp(CASE WHEN Volume IS NOT NULL THEN High END) > 0
             AND stddev_samp(CASE WHEN High IS NOT NULL THEN Volume END) > 0
            THEN corr(High, Volume) END AS corr
FROM cur GROUP BY 1, 2
"""


def close_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of Close over all current bars."""
    return explore.describe(_current(spark, root), ["Close"]).drop("column_name")


CLOSE_DESCRIBE_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT count(Close) AS n, avg(Close) AS mean, stddev_samp(Close) AS stddev,
       min(Close) AS min, max(Close) AS max
FROM cur
"""


def bars_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each column of the raw bar table: name, position, type and non-null count."""
    return explore.schema_profile(raw_bars(spark, root))


# Column names, positions and Spark type names of the stored bar table, in table order.
_BAR_COLUMNS = [
    ("ticker", "string"),
    ("Date", "date"),
    ("Open", "double"),
    ("High", "double"),
    ("Low", "double"),
    ("Close", "double"),
    ("Volume", "bigint"),
    ("AdjClose", "double"),
    ("loaded_at", "timestamp_ntz"),
]

BARS_SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"'{dtype}' AS data_type, count({name}) AS non_null FROM stock_bars"
    for i, (name, dtype) in enumerate(_BAR_COLUMNS)
)


def bars_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each price column, per ticker."""
    return explore.describe(_current(spark, root), PRICE_COLUMNS, keys=["ticker"])


BARS_DESCRIBE_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
long AS (
  SELECT ticker, column_name, v FROM (
    SELECT ticker, CAST(Open AS DOUBLE) AS Open, CAST(High AS DOUBLE) AS High,
           CAST(Low AS DOUBLE) AS Low, CAST(Close AS DOUBLE) AS Close,
           CAST(Volume AS DOUBLE) AS Volume, CAST(AdjClose AS DOUBLE) AS AdjClose FROM cur)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (Open, High, Low, Close, Volume, AdjClose))
)
SELECT ticker, column_name, count(v) AS n, avg(v) AS mean,
       stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM long GROUP BY 1, 2
"""


def hv_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Every current bar with High / Volume; null for a null side or zero Volume."""
    cur = _current(spark, root).select("ticker", "Date", "High", "Volume")
    return explore.ratio_column(cur, "High", "Volume", name="hv_ratio")


HV_RATIO_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT ticker, Date, High, Volume,
       CASE WHEN Volume <> 0 THEN High / CAST(Volume AS DOUBLE) END AS hv_ratio
FROM cur
"""


def bars_first_columns(spark: SparkSession, root: str) -> DataFrame:
    """The raw bar table, every row, cut to its first five columns by position."""
    return explore.first_columns(raw_bars(spark, root), 5)


BARS_FIRST_COLUMNS_SQL = "SELECT ticker, Date, Open, High, Low FROM stock_bars"


def bars_close_below_filter(spark: SparkSession, root: str, limit: float = 600.0) -> DataFrame:
    """Current bars whose Close is below ``limit``; a null or NaN Close never matches."""
    cur = _current(spark, root).select("ticker", "Date", "Close")
    close = F.col("Close")
    return explore.filter_rows(cur, (close < F.lit(limit)) & ~F.isnan(close))


BARS_CLOSE_BELOW_FILTER_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT ticker, Date, Close FROM cur WHERE Close < 600 AND NOT isnan(Close)
"""


def volume_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's smallest and largest daily Volume."""
    return explore.min_max(_current(spark, root), "Volume", keys=["ticker"])


VOLUME_MIN_MAX_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT ticker, min(Volume) AS min_volume, max(Volume) AS max_volume FROM cur GROUP BY 1
"""


def _close_below(limit: float = 600.0):
    close = F.col("Close")
    return (close < F.lit(limit)) & ~F.isnan(close)


def days_close_below_600(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the number of current bars that closed below 600."""
    return explore.count_where(
        _current(spark, root), _close_below(), keys=["ticker"], name="days_below"
    )


DAYS_CLOSE_BELOW_600_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT ticker, CAST(count_if(Close < 600 AND NOT isnan(Close)) AS BIGINT) AS days_below
FROM cur GROUP BY 1
"""


def percent_high_above_500(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the percentage of current bars whose High exceeded 500."""
    return explore.percent_where(
        _current(spark, root), F.col("High") > F.lit(500.0), keys=["ticker"], name="pct"
    )


PERCENT_HIGH_ABOVE_500_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT ticker, 100.0 * count_if(High > 500) / count(*) AS pct FROM cur GROUP BY 1
"""


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Per ticker and calendar month, the first and last known Close and the return between them."""
    close = F.col("Close")
    known = close.isNotNull() & ~F.isnan(close)
    return (
        current_bars(bars.select("ticker", "Date", "Close", "loaded_at"))
        .groupBy("ticker", F.trunc("Date", "month").alias("month_start"))
        .agg(
            F.min_by("Close", F.when(known, F.col("Date"))).alias("first_close"),
            F.max_by("Close", F.when(known, F.col("Date"))).alias("last_close"),
        )
        .withColumn("monthly_return", F.try_divide("last_close", "first_close") - 1)
    )


def stock_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returns of every ticker."""
    return monthly_returns(raw_bars(spark, root))


STOCK_MONTHLY_RETURNS_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
m AS (SELECT ticker, CAST(date_trunc('month', Date) AS DATE) AS month_start,
             arg_min(Close, Date) FILTER (NOT isnan(Close)) AS first_close,
             arg_max(Close, Date) FILTER (NOT isnan(Close)) AS last_close
      FROM cur GROUP BY 1, 2)
SELECT *, last_close / nullif(first_close, 0) - 1 AS monthly_return FROM m
"""


def high_volume_corr(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the Pearson correlation of High and Volume over complete current bars."""
    return explore.pearson_corr(_current(spark, root), "High", "Volume", keys=["ticker"])


HIGH_VOLUME_CORR_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT ticker,
       CASE WHEN stddev_samp(CASE WHEN Volume IS NOT NULL THEN High END) > 0
             AND stddev_samp(CASE WHEN High IS NOT NULL THEN Volume END) > 0
            THEN corr(High, Volume) END AS corr
FROM cur GROUP BY 1
"""


def daily_max_high(spark: SparkSession, root: str) -> DataFrame:
    """For every trading day, the highest High over all tickers and how many tickers traded."""
    cur = _current(spark, root)
    return cur.groupBy("Date").agg(
        F.max("High").alias("max_high"), F.count(F.lit(1)).alias("tickers")
    )


DAILY_MAX_HIGH_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT Date, max(High) AS max_high, count(*) AS tickers FROM cur GROUP BY 1
"""


def exam_report(bars: DataFrame) -> DataFrame:
    """Per ticker, every answer of the daily-price exam over its current bars.

    One aggregate gives them all: the peak day is the greatest (High, negated day), so the
    earliest of equal highs.
    """
    cur = current_bars(bars.select("ticker", "Date", "High", "Close", "Volume", "loaded_at"))
    high, close, volume = F.col("High"), F.col("Close"), F.col("Volume")
    peak = F.struct(high.alias("high"), (-F.unix_date("Date")).alias("day"))
    stats = cur.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.coalesce(_close_below(), F.lit(False))).alias("close_below_600"),
        (
            F.count_if(F.coalesce(high > F.lit(500.0), F.lit(False))).cast("double")
            * 100
            / F.count(F.lit(1))
        ).alias("pct_high_above_500"),
        F.min(volume).alias("min_volume"),
        F.max(volume).alias("max_volume"),
        guarded_corr("High", "Volume").alias("corr_high_volume"),
        F.avg(close).alias("mean_close"),
        F.max(F.when(high.isNotNull(), peak)).alias("peak"),
    )
    return stats.select(
        "ticker",
        "days",
        "close_below_600",
        "pct_high_above_500",
        "min_volume",
        "max_volume",
        "corr_high_volume",
        F.date_from_unix_date(-F.col("peak.day")).alias("peak_date"),
        F.col("peak.high").alias("peak_high"),
        "mean_close",
    )


def stock_exam_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-ticker exam report, written as a table; returns the stored table."""
    path = work_dir(spark, "stock_exam_report")
    return write_table(exam_report(raw_bars(spark, root)), path)


STOCK_EXAM_REPORT_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
stats AS (
  SELECT ticker, count(*) AS days,
         CAST(count_if(Close < 600 AND NOT isnan(Close)) AS BIGINT) AS close_below_600,
         100.0 * count_if(High > 500) / count(*) AS pct_high_above_500,
         min(Volume) AS min_volume, max(Volume) AS max_volume,
         CASE WHEN stddev_samp(CASE WHEN Volume IS NOT NULL THEN High END) > 0
               AND stddev_samp(CASE WHEN High IS NOT NULL THEN Volume END) > 0
              THEN corr(High, Volume) END AS corr_high_volume,
         avg(Close) AS mean_close
  FROM cur GROUP BY 1),
peaks AS (
  SELECT ticker, Date AS peak_date, High AS peak_high FROM cur WHERE High IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY High DESC, Date) = 1)
SELECT s.ticker, days, close_below_600, pct_high_above_500, min_volume, max_volume,
       corr_high_volume, peak_date, peak_high, mean_close
FROM stats s LEFT JOIN peaks p ON s.ticker = p.ticker
"""


def bar_problems():
    """The reason a current bar is unusable for the price report, or null when it is usable.

    'missing_value': High, Close or Volume is null or NaN. Otherwise 'inconsistent': Low above
    High, or Open or Close outside [Low, High], judged only where the values are present.
    """
    o, h, lo, c, v = (F.col(x) for x in ("Open", "High", "Low", "Close", "Volume"))

    def missing(x):
        return x.isNull() | F.isnan(x)

    def outside(x):
        present = x.isNotNull() & lo.isNotNull() & h.isNotNull()
        return present & ((x < lo) | (x > h))

    low_above_high = lo.isNotNull() & h.isNotNull() & (lo > h)
    return F.when(missing(h) | missing(c) | v.isNull(), F.lit("missing_value")).when(
        low_above_high | outside(o) | outside(c), F.lit("inconsistent")
    )


def split_valid_bars(bars: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Current bars split into a clean and a quarantine table under ``path``, in one pass."""
    return quarantine_split(current_bars(bars), bar_problems(), path)


def validate_stock_bars(spark: SparkSession, root: str) -> DataFrame:
    """Rejected current bars with their reason; the usable ones go to the clean table."""
    _, quarantine = split_valid_bars(raw_bars(spark, root), work_dir(spark, "validate_stock_bars"))
    return quarantine.select("ticker", "Date", "reason")


VALIDATE_STOCK_BARS_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
r AS (
  SELECT ticker, Date,
    CASE WHEN High IS NULL OR isnan(High) OR Close IS NULL OR isnan(Close) OR Volume IS NULL
           THEN 'missing_value'
         WHEN (Low IS NOT NULL AND High IS NOT NULL)
              AND (Low > High OR (Open IS NOT NULL AND (Open < Low OR Open > High))
                   OR (Close < Low OR Close > High))
           THEN 'inconsistent' END AS reason
  FROM cur)
SELECT ticker, Date, reason FROM r WHERE reason IS NOT NULL
"""
