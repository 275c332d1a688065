"""Quality rules that judge whole hosts by how often their documents fail.

A document is measured by counts of its words, symbols, repeated lines and repeated word runs.
Failures are summed by host, and each host's failure rate is drawn towards the rate of all hosts by
a beta prior fitted to the hosts themselves, so a host with few documents needs strong evidence.
Documents of hosts whose rate stays above the limit are rejected along with those that fail alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

_SPACE = r"[ \t-\r]+"  # ASCII white space
_RUN = 5


def _repeated_words(words: str) -> str:
    """SQL for the number of words inside five-word runs that occur twice or more."""
    run = ", ".join(f"{words}[i + {j}]" for j in range(_RUN))
    runs = f"transform(sequence(0, size({words}) - {_RUN}), i -> xxhash64({run}))"
    # Equal runs are neighbours once sorted; the words that their places cover are counted.
    places = """transform(array(sort_array(transform(r, (h, i) -> struct(h, i)))), s ->
        sort_array(transform(filter(s, (x, j) -> x.h = get(s, j - 1).h OR x.h = get(s, j + 1).h), x -> x.i)))[0]"""
    covered = f"""aggregate({places}, struct(0L AS n, {-_RUN} AS last),
        (a, i) -> struct(a.n + least({_RUN}, i - a.last) AS n, i AS last), a -> a.n)"""
    return f"""if(size({words}) < {_RUN}, 0L, transform(array({runs}), r ->
        if(size(array_distinct(r)) = size(r), 0L, {covered}))[0])"""


def measures(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words).

    Lines of white space alone don't count. Words are parted by ASCII white space. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", text.alias("text"), F.array_remove(F.split(text, _SPACE), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")
    rows = rows.select("doc_id", "source", "text", "words", lines.alias("lines"))

    def count(c: Column, name: str) -> Column:
        return c.cast("long").alias(name)

    return rows.select(
        "doc_id", "source",
        count(F.size("words"), "n_words"),
        count(F.length(F.array_join("words", "")), "word_chars"),
        count(F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")), "n_symbols"),
        count(F.size("lines"), "n_lines"),
        count(F.size("lines") - F.size(F.array_distinct("lines")), "n_dup_lines"),
        count(F.expr(_repeated_words("words")), "n_repeat_words"),
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Rows (source, n_docs, n_failed, failure_rate), the rate shrunk by the hosts' own beta prior.

    ``measured`` has source and failed. The prior has the mean of all documents and the spread of
    the hosts' rates beyond what chance gives; hosts that differ no more than by chance all get the
    mean. Documents without a source belong to no host.
    """
    hosts = measured.where("source IS NOT NULL").groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    n, failed, hosts_n, squares = hosts.agg(
        F.sum("n_docs"), F.sum("n_failed"), F.count("*"), F.sum(F.expr("n_docs * double(n_docs)"))
    ).first()
    if not n:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    mean = failed / n
    spread = hosts.agg(F.sum(F.expr(f"n_docs * pow(n_failed / n_docs - {mean!r}D, 2)"))).first()[0]
    chance = mean * (1 - mean)
    beyond = (spread - (hosts_n - 1) * chance) / max(n - squares / n, 1e-9)
    if chance == 0 or beyond <= 0:
        return hosts.withColumn("failure_rate", F.lit(mean))
    weight = max(chance / beyond - 1, 0.0)  # documents that the prior is worth
    return hosts.withColumn(
        "failure_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + F.lit(weight))
    )


def judge_documents(
    docs: DataFrame, min_words: int = 10, max_repeated: int = 20, max_symbols: int = 10,
    max_host_rate: float = 0.5, max_dup_lines: int = 30,
) -> DataFrame:
    """Measure every document and judge it by its own counts and by its host.

    ``docs`` needs doc_id, text and source (the host); other columns are ignored. Adds to the
    measures: base_failed (fewer than ``min_words`` words, or more than ``max_repeated`` percent of
    them in repeated runs), host_rate (the shrunk share of the host's documents that fail this or
    have more than ``max_symbols`` symbols per 100 word characters or more than ``max_dup_lines``
    percent of lines that repeat an earlier one; null without a source) and kept
    (neither the document nor its host failed). One row per document; an empty table gives none.
    """
    base = F.expr(f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeated} * n_words")
    failed = F.expr(
        f"base_failed OR 100 * n_symbols > {max_symbols} * word_chars OR 100 * n_dup_lines > {max_dup_lines} * n_lines"
    )
    measured = measures(docs).withColumn("base_failed", base).withColumn("failed", failed).drop("n_lines")
    rows = stored(measured, "host-rules")
    hosts = host_rates(rows.select("source", "failed"))
    hosts = hosts.select("source", F.col("failure_rate").alias("host_rate"))
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)
    return rows.drop("failed").join(hosts, "source", "left").withColumn("kept", kept)
