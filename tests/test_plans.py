"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

from tessera.operators.merge import _touched_filter, read_partitioned
from tessera.plans import bank, lists, stock
from tessera.plans.bars_merge import bar_partitions, write_bar_table
from tessera.sources.schemas import STOCK_BARS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_ticker_answers_reduce_before_each_exchange(spark, small):
    plan = _plan(stock.exam_report(stock.raw_bars(spark, small)))
    assert plan.count("FileScan") == 1  # all answers from one pass
    assert plan.count("WindowGroupLimit") == 2  # partial and final
    assert "partial_count" in plan and "partial_max" in plan
    # The aggregate takes rows in the order the window left them: only its small result is sorted.
    assert plan.count("Sort [") == 3


def test_membership_never_forces_a_broadcast(spark, small):
    plan = lists.triple_membership(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()


def test_keyed_split_has_no_shuffle_beyond_dedupe(spark, small):
    plan = _plan(bank.bank_keyed_split(spark, small))
    assert plan.count("Exchange") == 1


def test_merge_reads_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "bars")
    row = ("AAAA", dt.date(2013, 5, 6), 1.0, 1.0, 1.0, 1.0, 1, 1.0, dt.datetime(2013, 5, 6, 18))
    later = ("AAAA", dt.date(2014, 7, 1), 2.0, 2.0, 2.0, 2.0, 1, 2.0, dt.datetime(2014, 7, 1, 18))
    write_bar_table(spark.createDataFrame([row, later], STOCK_BARS), path)
    names = list(bar_partitions())
    batch = spark.createDataFrame([later], STOCK_BARS).withColumns(
        {n: e.cast("string") for n, e in bar_partitions().items()}
    )
    stored = read_partitioned(spark, path, STOCK_BARS, names)
    pruned = stored.filter(_touched_filter(batch, names))
    scan = pruned._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.partitionFilters().size() == 1
    assert [r.Date for r in pruned.collect()] == [dt.date(2014, 7, 1)]
