"""The bar merge and the three streams, on small batches the tests build, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from tessera.operators import merge
from tessera.plans.bars_merge import read_bar_table, upsert_bars, write_bar_table
from tessera.sources.schemas import BANK_CONTACTS, STOCK_BARS
from tessera.streaming import bank as bank_stream
from tessera.streaming import bars as bar_streams


def _bar(ticker, day, close, loaded):
    return (ticker, day, close, close + 1, close - 1, close, 100, close, loaded)


D1, D2, D3 = dt.date(2013, 12, 30), dt.date(2014, 1, 2), dt.date(2014, 2, 3)
T = dt.datetime


def test_upsert_keeps_latest_and_is_idempotent(spark, tmp_path):
    # Made-up bars: a revision, a repeat, an older copy and a new key.
    path = str(tmp_path / "bars")
    base = spark.createDataFrame(
        [_bar("AAAA", D1, 10.0, T(2013, 12, 30, 18)), _bar("BBBB", D1, 20.0, T(2013, 12, 30, 18))],
        STOCK_BARS,
    )
    write_bar_table(base, path)
    updates = spark.createDataFrame(
        [
            _bar("AAAA", D1, 11.0, T(2014, 1, 5, 18)),  # revision of a stored bar
            _bar("AAAA", D1, 11.0, T(2014, 1, 5, 18)),  # exact repeat
            _bar("BBBB", D1, 19.0, T(2013, 12, 29, 18)),  # older than the stored bar
            _bar("AAAA", D2, 12.0, T(2014, 1, 2, 18)),  # new key
            _bar("aaaa", D2, 13.0, T(2014, 1, 2, 18)),  # ticker text is compared exactly
        ],
        STOCK_BARS,
    )
    upsert_bars(updates, path)
    first = sorted(tuple(r) for r in read_bar_table(spark, path).collect())
    upsert_bars(updates, path)
    second = sorted(tuple(r) for r in read_bar_table(spark, path).collect())
    assert first == second
    closes = {(r[0], r[1]): r[5] for r in first}
    assert closes == {("AAAA", D1): 11.0, ("BBBB", D1): 20.0, ("AAAA", D2): 12.0, ("aaaa", D2): 13.0}
    # The same merge on a table also bucketed by ticker gives the same rows.
    bucketed = str(tmp_path / "bucketed")
    write_bar_table(base, bucketed, ticker_buckets=4)
    upsert_bars(updates, bucketed, ticker_buckets=4)
    assert sorted(tuple(r) for r in read_bar_table(spark, bucketed, ticker_buckets=4).collect()) == first


def _drop(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_bar_streams_survive_restart(spark, tmp_path):
    src, ck1, ck2 = str(tmp_path / "src"), str(tmp_path / "ck1"), str(tmp_path / "ck2")
    latest, yearly = str(tmp_path / "latest"), str(tmp_path / "yearly")
    _drop(spark, [_bar("AAAA", D2, 12.0, T(2014, 1, 9, 18)), _bar("AAAA", D1, 10.0, T(2013, 12, 30, 18))], STOCK_BARS, src)
    _drop(spark, [_bar("AAAA", D3, 30.0, T(2014, 2, 3, 18))], STOCK_BARS, src)
    bar_streams.start_latest_bars(spark, src, latest, ck1, max_files=1).awaitTermination()
    bar_streams.start_yearly_max_high(spark, src, yearly, ck2, max_files=1).awaitTermination()
    # Later: a late revision of an old bar arrives, and the jobs restart from their checkpoints.
    _drop(spark, [_bar("AAAA", D2, 50.0, T(2014, 3, 1, 18)), _bar("AAAA", D2, 50.0, T(2014, 3, 1, 18))], STOCK_BARS, src)
    bar_streams.start_latest_bars(spark, src, latest, ck1, max_files=1).awaitTermination()
    bar_streams.start_yearly_max_high(spark, src, yearly, ck2, max_files=1).awaitTermination()
    rows = {(r.ticker, r.Date): r.Close for r in bar_streams.latest_bars(spark, latest).collect()}
    assert rows == {("AAAA", D1): 10.0, ("AAAA", D2): 50.0, ("AAAA", D3): 30.0}
    highs = {(r.ticker, r.year): r.max_high for r in bar_streams.yearly_max_high(spark, yearly).collect()}
    assert highs == {("AAAA", 2013): 11.0, ("AAAA", 2014): 51.0}
    # Running again with nothing new changes nothing.
    bar_streams.start_latest_bars(spark, src, latest, ck1).awaitTermination()
    assert bar_streams.latest_bars(spark, latest).count() == 3


def _contact(cid, ts, recorded, y):
    row = {f.name: None for f in BANK_CONTACTS}
    row.update(contact_id=cid, client_id=7, contact_ts=ts, recorded_at=recorded, y=y)
    return tuple(row[f.name] for f in BANK_CONTACTS)


def test_bank_month_stream_counts_each_contact_once(spark, tmp_path):
    # Made-up contacts: a repeat, a padded outcome and a call recorded late.
    src, ck, table = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "table")
    jan, feb = T(2020, 1, 20, 10), T(2020, 2, 3, 10)
    _drop(spark, [_contact(1, jan, jan, "yes"), _contact(2, jan, jan, " no")], BANK_CONTACTS, src)
    bank_stream.start_outcomes_by_month(spark, src, table, ck, max_files=1).awaitTermination()
    # A repeat of contact 1 and a January call recorded 29 days late, after a restart.
    late = jan + dt.timedelta(days=29)
    _drop(spark, [_contact(1, jan, jan, "yes"), _contact(3, feb, feb, "no"), _contact(4, jan, late, "no")], BANK_CONTACTS, src)
    bank_stream.start_outcomes_by_month(spark, src, table, ck, max_files=1).awaitTermination()
    got = {
        r.month_start: (r.contacts, r.yes_count, r.no_count, r.other_count)
        for r in bank_stream.outcomes_by_month(spark, table).collect()
    }
    assert got == {dt.date(2020, 1, 1): (3, 1, 1, 1), dt.date(2020, 2, 1): (1, 0, 1, 0)}
    assert os.path.isdir(ck)


def test_bank_month_stream_takes_files_in_any_order(spark, tmp_path):
    # Made-up contacts over four years; the newest arrive first, and an old one is repeated last.
    rows = [_contact(i, T(2018 + i % 4, 5, 3, 10), T(2018 + i % 4, 5, 3, 11), "yes") for i in range(12)]
    by_year = [[r for i, r in enumerate(rows) if i % 4 == g] for g in range(4)]
    seen = []
    for n, order in enumerate([[3, 2, 1, 0], [0, 1, 2, 3], [2, 0, 3, 1]]):
        src, ck, table = (str(tmp_path / f"{n}" / x) for x in ("src", "ck", "table"))
        for g in order:
            _drop(spark, by_year[g], BANK_CONTACTS, src)
            bank_stream.start_outcomes_by_month(spark, src, table, ck, max_files=1).awaitTermination()
        _drop(spark, by_year[0], BANK_CONTACTS, src)
        bank_stream.start_outcomes_by_month(spark, src, table, ck, max_files=1).awaitTermination()
        seen.append(sorted(tuple(r) for r in bank_stream.outcomes_by_month(spark, table).collect()))
    assert seen[0] == [(dt.date(2018 + g, 5, 1), 3, 3, 0, 0) for g in range(4)]
    assert seen[0] == seen[1] == seen[2]


def test_merge_after_a_crash_loses_no_row(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "bars")
    write_bar_table(spark.createDataFrame([_bar("AAAA", D1, 10.0, T(2013, 12, 30, 18))], STOCK_BARS), path)

    def crash(*args):
        # The old partition is gone and the new one isn't there yet.
        shutil.rmtree(f"{path}/bar_month=2013-12")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(merge, "_replace", crash)
        with pytest.raises(RuntimeError):
            upsert_bars(spark.createDataFrame([_bar("BBBB", D1, 20.0, T(2013, 12, 30, 18))], STOCK_BARS), path)
    upsert_bars(spark.createDataFrame([_bar("CCCC", D1, 30.0, T(2013, 12, 30, 18))], STOCK_BARS), path)
    assert {r.ticker for r in read_bar_table(spark, path).collect()} == {"AAAA", "BBBB", "CCCC"}


def test_stream_and_batch_finish_each_others_merges(spark, tmp_path, monkeypatch):
    src, ck, path = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "bars")
    write_bar_table(spark.createDataFrame([_bar("AAAA", D1, 10.0, T(2013, 12, 30, 18))], STOCK_BARS), path)
    _drop(spark, [_bar("BBBB", D1, 20.0, T(2013, 12, 30, 18))], STOCK_BARS, src)
    mark = merge._mark

    def stop_before_applied(spark, folder, name):
        if name == merge._APPLIED:
            raise RuntimeError("stopped")
        mark(spark, folder, name)

    with monkeypatch.context() as m:
        m.setattr(merge, "_mark", stop_before_applied)
        with pytest.raises(Exception, match="stopped"):
            bar_streams.start_latest_bars(spark, src, path, ck).awaitTermination()
    upsert_bars(spark.createDataFrame([_bar("CCCC", D1, 30.0, T(2013, 12, 30, 18))], STOCK_BARS), path)
    bar_streams.start_latest_bars(spark, src, path, ck).awaitTermination()
    assert {r.ticker for r in read_bar_table(spark, path).collect()} == {"AAAA", "BBBB", "CCCC"}
