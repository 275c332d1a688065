"""Shared steps of the multi-pass operators: stored tables and removal of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the stored table.

    Later passes then read files instead of repeating the work, and a lost executor costs a
    re-read. The folder is new for every call; what stays in it is cleared with the checkpoint
    folder by whoever owns that storage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``dropped``, with all their columns.

    The list grows with the corpus, so it is joined by a shuffle rather than broadcast.
    """
    dropped = dropped.select(F.col("doc_id").alias("_dropped_id")).hint("merge")
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")
