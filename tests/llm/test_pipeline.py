"""The whole corpus pipeline on a folder of small tables made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tessera.llm import quality_model
from tessera.llm.queries import held_out, tokenizer_file


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean prose, junk, a near copy, a passage in two documents, and one with a benchmark item."""
    r = random.Random(8)
    words = ["".join(r.choice("aeiou" if i % 2 else "bcdfglmnprst") for i in range(r.randint(3, 9))) for _ in range(900)]

    def prose(n):
        return " ".join(r.choice(words) for _ in range(n)).capitalize() + "."

    texts = {i: prose(r.randint(60, 120)) for i in range(60)}
    junk = {100 + i: " | ".join(["CLICK 99!! $$$ ###"] * r.randint(5, 30)) + f" {i}" for i in range(60)}
    shared, item = prose(60), prose(25)
    texts[200] = texts[3] + " Indeed"
    texts[201], texts[202] = f"{prose(50)} {shared} {prose(50)}", f"{prose(50)} {shared} {prose(50)}"
    texts[203] = f"{prose(40)} {item} {prose(40)}"
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "host", len(t)) for i, t in {**texts, **junk}.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in [*range(60), *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, shared


def test_poor_documents_go_as_their_scores_say(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables[0]}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.where(~held_out(F.col("doc_id")))
    odd = spark.createDataFrame([(900, None, None, None, None), (901, "", "", "", 0)], docs.schema)
    docs = docs.unionByName(odd)
    good = {r.doc_id for r in quality_model.score_quality(docs, labels).where("score >= 0.5").collect()}
    assert {r.doc_id for r in quality_model.drop_poor(docs, labels).collect()} == good
    assert quality_model.drop_poor(docs.limit(0), labels).count() == 0
