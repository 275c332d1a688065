"""Daily bar jobs against their SQL statements of the same answers, on clean and dirty tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import explore
from tessera.plans import stock
from tests.conftest import assert_matches_sql, table_dirs

CASES = [
    (stock.yearly_max_high, stock.YEARLY_MAX_HIGH_SQL),
    (stock.monthly_avg_close, stock.MONTHLY_AVG_CLOSE_SQL),
    (stock.peak_high_day, stock.PEAK_HIGH_DAY_SQL),
    (stock.bars_sorted_preview, stock.BARS_SORTED_PREVIEW_SQL),
    (stock.yearly_high_volume_corr, stock.YEARLY_HIGH_VOLUME_CORR_SQL),
    (stock.close_describe, stock.CLOSE_DESCRIBE_SQL),
    (stock.bars_describe, stock.BARS_DESCRIBE_SQL),
    (stock.bars_schema_profile, stock.BARS_SCHEMA_PROFILE_SQL),
    (stock.hv_ratio, stock.HV_RATIO_SQL),
    (stock.bars_first_columns, stock.BARS_FIRST_COLUMNS_SQL),
    (stock.bars_close_below_filter, stock.BARS_CLOSE_BELOW_FILTER_SQL),
    (stock.volume_min_max, stock.VOLUME_MIN_MAX_SQL),
    (stock.days_close_below_600, stock.DAYS_CLOSE_BELOW_600_SQL),
    (stock.percent_high_above_500, stock.PERCENT_HIGH_ABOVE_500_SQL),
    (stock.high_volume_corr, stock.HIGH_VOLUME_CORR_SQL),
    (stock.daily_max_high, stock.DAILY_MAX_HIGH_SQL),
    (stock.stock_exam_report, stock.STOCK_EXAM_REPORT_SQL),
    (stock.stock_monthly_returns, stock.STOCK_MONTHLY_RETURNS_SQL),
    (stock.validate_stock_bars, stock.VALIDATE_STOCK_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql):
    for root in table_dirs(data_root):
        assert_matches_sql(job(spark, root), root, sql)


def test_schema_profile(spark, small):
    rows = {r.column_name: r for r in stock.bars_schema_profile(spark, small).collect()}
    raw = spark.read.parquet(f"{small}/stock_bars.parquet")
    assert list(rows) == raw.columns
    assert rows["Date"].data_type == "date" and rows["loaded_at"].data_type == "timestamp_ntz"
    assert rows["ticker"].position == 1
    assert rows["High"].non_null == raw.filter(F.col("High").isNotNull()).count()


def test_sorted_preview_is_ordered(spark, small):
    rows = stock.bars_sorted_preview(spark, small).collect()
    keys = [(r.ticker, r.Date) for r in rows]
    assert len(rows) == 20 and keys == sorted(keys)


def _bars(spark, rows):
    schema = "ticker string, Date date, High double, Volume bigint, Close double"
    return spark.createDataFrame(rows, schema)


def test_edge_cases_of_ratio_corr_and_peak(spark):
    d1, d2, d3 = dt.date(2012, 3, 1), dt.date(2015, 3, 2), dt.date(2015, 3, 3)
    df = _bars(
        spark,
        [
            ("AAAA", d1, 10.0, 0, 5.0),  # zero volume
            ("AAAA", d2, None, 100, None),  # null High
            ("AAAA", d3, 10.0, 200, 7.0),  # ties the peak, later day
            ("BBBB", d1, 3.0, 50, 1.0),  # one row only
            ("CCCC", d1, 4.0, 10, 1.0),  # constant High
            ("CCCC", d2, 4.0, 20, 1.0),
        ],
    )
    ratio = explore.ratio_column(df, "High", "Volume", "r").filter("ticker = 'AAAA'")
    assert [r.r for r in ratio.orderBy("Date").collect()] == [None, None, 0.05]
    corr = {r.ticker: r.corr for r in explore.pearson_corr(df, "High", "Volume", ["ticker"]).collect()}
    assert corr == {"AAAA": None, "BBBB": None, "CCCC": None}
    peak = explore.peak_rows(df, "High", ["Date"], ["ticker"]).filter("ticker = 'AAAA'").first()
    assert peak.Date == d1
    pct = explore.percent_where(df, F.col("High") > 5, ["ticker"]).filter("ticker = 'AAAA'")
    assert pct.first().pct == pytest.approx(200 / 3)
    monthly = explore.monthly_avg(df, "Date", "Close", ["ticker"]).filter("ticker = 'AAAA'")
    assert [(r.month, r.avg_close) for r in monthly.collect()] == [(3, 6.0)]


def test_empty_table_aggregates(spark):
    df = _bars(spark, [])
    row = explore.describe(df, ["Close"]).first()
    assert row.n == 0 and row.mean is None and row.stddev is None
    assert explore.percent_where(df, F.col("High") > 1).first().pct is None
    assert explore.pearson_corr(df, "High", "Volume").first().corr is None


def test_latest_version_keeps_last_loaded(spark):
    rows = [
        ("AAAA", dt.date(2012, 1, 2), 1.0, 1, 1.0, dt.datetime(2012, 1, 2, 18)),
        ("AAAA", dt.date(2012, 1, 2), 2.0, 1, 2.0, dt.datetime(2012, 1, 9, 18)),  # revision
        ("AAAA", dt.date(2012, 1, 2), 2.0, 1, 2.0, dt.datetime(2012, 1, 9, 18)),  # exact repeat
    ]
    schema = "ticker string, Date date, High double, Volume bigint, Close double, loaded_at timestamp_ntz"
    cur = stock.current_bars(spark.createDataFrame(rows, schema)).collect()
    assert len(cur) == 1 and cur[0].Close == 2.0


def test_current_bars_plan_limits_before_shuffle(spark, small):
    plan = stock.yearly_max_high(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    scan = stock.yearly_max_high(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "Open" not in scan.split("ReadSchema")[-1]


def test_monthly_returns_on_known_bars(spark):
    # Made-up closes: a gap at the start of the month, a NaN at its end, and a month without any.
    day, nan = dt.date, float("nan")
    rows = [("A", day(2012, 3, 1), None), ("A", day(2012, 3, 2), 10.0), ("A", day(2012, 3, 9), 15.0),
            ("A", day(2012, 3, 12), nan), ("A", day(2015, 3, 2), 4.0), ("A", day(2015, 4, 1), None)]
    rows = [(*r, dt.datetime(2016, 1, 1)) for r in rows] + [("A", day(2015, 3, 2), 5.0, dt.datetime(2016, 2, 1))]
    bars = spark.createDataFrame(rows, "ticker string, Date date, Close double, loaded_at timestamp_ntz")
    assert sorted(tuple(r)[1:] for r in stock.monthly_returns(bars).collect()) == [
        (day(2012, 3, 1), 10.0, 15.0, 0.5), (day(2015, 3, 1), 5.0, 5.0, 0.0), (day(2015, 4, 1), None, None, None)
    ]
