"""Campaign planning, stock risk and the sales channel model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.ranking import equal_groups
from tessera.plans import campaign, stock_risk, wholesale
from tessera.sources.schemas import BANK_CONTACTS, STOCK_BARS
from tests.conftest import assert_matches_sql, table_dirs


def test_reports_match_sql(spark, data_root):
    for root in table_dirs(data_root):
        assert_matches_sql(campaign.bank_campaign_report(spark, root), root, campaign.BANK_CAMPAIGN_REPORT_SQL)
        assert_matches_sql(stock_risk.stock_risk_report(spark, root), root, stock_risk.STOCK_RISK_REPORT_SQL)


def test_response_rates_of_known_contacts(spark):
    rows = [("Admin ", "yes"), ("admin", "no"), ("  ", "yes"), (None, "YES"), ("cook", None)]
    got = campaign.response_rates(spark.createDataFrame(rows, "job string, y string"), ["job"]).collect()
    assert {tuple(r)[1:] for r in got} == {
        ("admin", 2, 1, 1, 0.5, 0.75),
        (None, 2, 1, 0, 1.0, 1.5),
        ("cook", 1, 0, 0, None, None),
    }


def test_risk_of_known_prices(spark):
    start = dt.date(2015, 1, 5)

    def bars(ticker, prices):
        for i, p in enumerate(prices):
            yield (ticker, start + dt.timedelta(i), None, None, None, None, None, p, dt.datetime(2016, 1, 1))

    prices = {"UP": [1.0, 2.0, 4.0], "DOWN": [4.0, 2.0, None, 4.0, 2.0], "ONE": [5.0], "BAD": [0.0, float("nan")]}
    rows = [r for t, p in prices.items() for r in bars(t, p)]
    got = {r.ticker: r for r in stock_risk.risk_report(spark.createDataFrame(rows, STOCK_BARS)).collect()}
    assert set(got) == {"UP", "DOWN", "ONE"}
    assert tuple(got["UP"])[1:] == (2, 0.0, 0.0, 0.0, start)
    assert (got["DOWN"].returns, got["DOWN"].max_drawdown) == (3, 0.5)
    assert got["DOWN"].trough_date == start + dt.timedelta(1)
    # Its returns are -0.5, 1, -0.5 on days when the market's are 0.25, 1, -0.5.
    assert got["DOWN"].beta == pytest.approx(1.125 / 1.125)
    assert tuple(got["ONE"])[1:] == (0, None, None, 0.0, start)


def test_equal_groups_split_ties(spark, tmp_path):
    df = spark.range(0, 1003, 1, 7).select("id", F.when(F.col("id") % 3 == 0, 0.5).otherwise(F.rand(1)).alias("p"))
    order = [F.col("p").desc(), F.col("id")]
    rows = equal_groups(df, order, 10, str(tmp_path / "ranked"), "decile").collect()
    want = sorted(rows, key=lambda r: (-r.p, r.id))
    assert [r.decile for r in want] == [i * 10 // 1003 + 1 for i in range(1003)]
    none = equal_groups(df.limit(0), order, 10, str(tmp_path / "none"))
    assert none.columns == ["id", "p", "group"] and none.count() == 0


def test_campaign_scores_rank_and_calibrate(spark, medium):
    scores = campaign.bank_campaign_scoring(spark, medium)
    outcome = campaign.contacts(spark, medium, "contact_id", "contact_ts", "y")
    late = outcome.where("contact_ts >= '2021-01-01'")
    assert scores.count() == late.count() == scores.join(late, "contact_id").count()
    decided = scores.join(late.where("y IN ('yes', 'no')"), "contact_id")
    yes = F.avg((F.col("y") == "yes").cast("double"))
    chance, share = decided.agg(F.avg("probability"), yes).first()
    assert abs(chance - share) < 0.05
    assert decided.where("decile = 1").agg(yes).first()[0] >= 2 * share
    spans = scores.groupBy("decile").agg(F.min("probability"), F.max("probability"), F.count("*")).orderBy("decile").collect()
    assert all(a[1] >= b[2] for a, b in zip(spans, spans[1:]))
    sizes = [s[3] for s in spans]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1


def test_campaign_needs_past_outcomes(spark, tmp_path):
    empty = spark.createDataFrame([], BANK_CONTACTS)
    with pytest.raises(ValueError):
        campaign.score_campaign(empty, empty, str(tmp_path))


def test_channel_model_beats_the_majority(spark, medium):
    row = wholesale.wholesale_channel_classifier(spark, medium).first()
    assert row.n_train + row.n_test == wholesale.points(spark, medium).count()
    assert row.accuracy >= row.majority_share + 0.1


def test_channel_model_on_few_customers(spark, small):
    pts = wholesale.points(spark, small)
    assert tuple(wholesale.channel_accuracy(pts.limit(0)).first()) == (0, 0, None, None)
    one = wholesale.channel_accuracy(pts.where("Channel = 1")).first()
    assert (one.accuracy, one.majority_share) == (1.0, 1.0)
