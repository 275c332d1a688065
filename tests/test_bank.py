"""Bank recoding, validation, vectors, category index and the keyed split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import recode_outcome, strict_int
from tessera.operators import features
from tessera.plans import bank
from tests.conftest import assert_matches_sql, table_dirs

CASES = [
    (bank.bank_outcome_recode, bank.BANK_OUTCOME_RECODE_SQL),
    (bank.bank_svm_labels, bank.BANK_SVM_LABELS_SQL),
    (bank.bank_feature_vectors, bank.BANK_FEATURE_VECTORS_SQL),
    (bank.bank_feature_index, bank.BANK_FEATURE_INDEX_SQL),
    (bank.bank_keyed_split, bank.BANK_KEYED_SPLIT_SQL),
    (bank.dedupe_bank_contacts, bank.DEDUPE_BANK_CONTACTS_SQL),
    (bank.bank_client_history, bank.BANK_CLIENT_HISTORY_SQL),
    (bank.validate_bank_contacts, bank.VALIDATE_BANK_CONTACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql):
    for root in table_dirs(data_root):
        assert_matches_sql(job(spark, root), root, sql)


def test_strict_recode(spark):
    # Made-up outcome texts, dirty on purpose.
    texts = ["yes", "no", "YES", " no", "unknown", "", None, "7", " -12 ", "+5", "1.5", "1e3", "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "y string")
    got = [r.code for r in df.select(recode_outcome("y").alias("code")).collect()]
    assert got == [1, 2, None, None, None, None, None, 7, -12, 5, None, None, None]
    assert df.select(strict_int("y")).count() == len(texts)


def test_clean_and_quarantine_add_up(spark, data_root):
    for root in table_dirs(data_root):
        distinct = bank.contacts(spark, root).count()
        bad = bank.validate_bank_contacts(spark, root).count()
        good = features.complete_rows(bank.contacts(spark, root), bank.FEATURES).filter(
            F.col("y").isin("yes", "no")
        ).count()
        assert bad + good == distinct


def test_keyed_split_ignores_partitioning(spark, small):
    df = bank.contacts(spark, small).select("contact_id")
    a = {r.contact_id: r.part for r in df.select("contact_id", bank.split_part().alias("part")).collect()}
    b = {
        r.contact_id: r.part
        for r in df.repartition(7).select("contact_id", bank.split_part().alias("part")).collect()
    }
    assert a == b
    share = sum(1 for p in a.values() if p == "test") / len(a)
    assert 0.25 < share < 0.35
    train, test = features.train_test_split(df, (0.7, 0.3), seed=42, key="contact_id")
    assert train.count() + test.count() == df.count()
    assert train.join(test, "contact_id").count() == 0


def test_label_among_features_is_rejected(spark, small):
    df = bank.contacts(spark, small)
    with pytest.raises(ValueError):
        features.assemble_features(df, ["balance", "label"], label="label")
