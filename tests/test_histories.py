"""Jobs on the history of bars and clients, against SQL and on small rows made up here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tessera.operators.patterns import frequent_patterns
from tessera.plans import bank_clients, bank_drift, stock_history
from tests.conftest import assert_matches_sql, table_dirs

CASES = [
    (stock_history.stock_bars_as_known, stock_history.STOCK_BARS_AS_KNOWN_SQL),
    (stock_history.stock_moving_figures, stock_history.STOCK_MOVING_FIGURES_SQL),
    (stock_history.stock_closest_tickers, stock_history.STOCK_CLOSEST_TICKERS_SQL),
    (stock_history.stock_momentum_backtest, stock_history.STOCK_MOMENTUM_BACKTEST_SQL),
    (bank_drift.bank_feature_drift, bank_drift.BANK_FEATURE_DRIFT_SQL),
    (bank_clients.bank_call_rounds, bank_clients.BANK_CALL_ROUNDS_SQL),
    (bank_clients.bank_time_to_yes, bank_clients.BANK_TIME_TO_YES_SQL),
    (bank_clients.bank_attribute_patterns, bank_clients.BANK_ATTRIBUTE_PATTERNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql):
    for root in table_dirs(data_root):
        assert_matches_sql(job(spark, root), root, sql)


def test_bars_as_known_ignore_what_came_later(spark):
    d, t = dt.date, dt.datetime
    monday, tuesday, friday = d(2014, 3, 3), d(2014, 3, 4), d(2014, 3, 7)
    rows = [
        ("A", monday, 10.0, t(2014, 3, 3, 18)),
        ("A", monday, 11.0, t(2014, 3, 4, 23, 59)),  # revised before the next midnight
        ("A", tuesday, 20.0, t(2014, 3, 7, 0, 0)),  # three days late
        ("A", monday, 12.0, t(2014, 3, 7, 9)),  # an old bar revised after a newer one is known
        ("B", friday, 5.0, t(2014, 3, 1, 9)),  # known before the first trading day
    ]
    bars = spark.createDataFrame(rows, "ticker string, Date date, Close double, loaded_at timestamp_ntz")
    known = {(r.ticker, r.as_of): (r.Date, r.Close) for r in stock_history.bars_as_known(bars).collect()}
    assert known == {
        ("A", monday): (monday, 10.0), ("A", tuesday): (monday, 11.0), ("A", friday): (tuesday, 20.0),
        ("B", monday): (friday, 5.0), ("B", tuesday): (friday, 5.0), ("B", friday): (friday, 5.0),
    }
    assert stock_history.bars_as_known(bars.limit(0)).count() == 0


def test_closest_tickers_over_several_blocks(spark, monkeypatch):
    r = np.random.default_rng(4)
    market, days = r.normal(0, 0.01, 60), [dt.date(2014, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    rows, moves = [], {}
    for i in range(30):
        move = market * r.random() + r.normal(0, 0.01, 60) if i else np.zeros(60)  # the first never moves
        price = 100 * np.cumprod(1 + move)
        rows += [(f"T{i:02}", day, float(p), dt.datetime(2015, 1, 1)) for day, p in zip(days, price)]
        moves[f"T{i:02}"] = price[1:] / price[:-1] - 1
    monkeypatch.setattr(stock_history, "_BLOCK", 8)
    bars = spark.createDataFrame(rows, "ticker string, Date date, AdjClose double, loaded_at timestamp_ntz")
    found = {(x.ticker, x.rank): (x.other_ticker, x.correlation) for x in stock_history.closest_tickers(bars, 3, 50).collect()}
    del moves["T00"]
    expected = {}
    for a, x in moves.items():
        others = sorted((-round(float(np.corrcoef(x, y)[0, 1]), 6), b) for b, y in moves.items() if a != b)
        expected |= {(a, i): (b, -c) for i, (c, b) in enumerate(others[:3], 1)}
    assert found == expected
    assert stock_history.closest_tickers(bars, 3, 61).count() == 0


def test_rounds_part_at_exactly_thirty_days(spark):
    t = dt.datetime
    calls = [(7, t(2020, 1, 1, 9), "no"), (7, t(2020, 1, 31, 8, 59), "yes"), (7, t(2020, 3, 1, 8, 59), None), (7, t(2020, 3, 1, 8, 59), "no")]
    rows = bank_clients.call_rounds(spark.createDataFrame(calls, "client_id long, contact_ts timestamp_ntz, y string")).collect()
    assert sorted((r["round"], r.calls, r.yes_count) for r in rows) == [(1, 2, 1), (2, 2, 0)]


def test_patterns_leave_out_null_and_rare_values(spark):
    rows = [("a", "x", 1)] * 40 + [("a", None, 0)] * 20 + [("b", "x", 0)] * 39 + [("c", "y", 1)]
    df = spark.createDataFrame(rows, "p string, q string, hit int")
    found = {r.pattern: (r["rows"], r.hits, round(r.gain, 6)) for r in frequent_patterns(df, ["p", "q"], df.hit == 1, 2).collect()}
    assert found == {"p=a; q=x": (40, 40, round(1 - 40 / 60, 6)), "p=b; q=x": (39, 0, round(0 - 40 / 79, 6))}
    assert frequent_patterns(df.limit(0), ["p", "q"], df.hit == 1).count() == 0


def test_drift_of_moved_missing_and_new_values(spark):
    t = dt.datetime
    rows = [(t(2020, 5, i + 1), i, None) for i in range(10)] + [(t(2021, 1, 1), i, i) for i in range(5, 15)]
    rows += [(t(2021, 3, 9), None, None)]
    df = spark.createDataFrame(rows, "at timestamp_ntz, moved int, unknown int")
    found = {(r.feature, r.month_start.month): (r.contacts, r.missing, r.distance) for r in bank_drift.monthly_drift(df, ["moved", "unknown"], "at", dt.date(2021, 1, 1)).collect()}
    assert found == {("moved", 1): (10, 0, 0.5), ("moved", 3): (1, 1, None), ("unknown", 1): (10, 0, None), ("unknown", 3): (1, 1, None)}
