"""Find evaluation items that leaked into documents, by winnowed word fingerprints.

Texts are compared as words of ASCII letters and digits and all non-ASCII characters, with A-Z in
lower case. A window is ``length`` consecutive words of an item; an item with fewer words is one
window. Of the hashes of all word runs inside a window only the lowest is kept, so neighbouring
windows mostly share one fingerprint, and two texts that share a whole window always share its
fingerprint. Documents and items are joined on fingerprints; each hit is then extended to the full
window and compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import drop_documents, stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-/:-`{-\x7F]+"
_RUN = 5  # words hashed together, fewer in shorter windows
_BROADCAST_ROWS = 200_000  # fingerprints of items sent to every executor, at most about 10 MB


def word_array(text: Column) -> Column:
    """The words of a text; a null text has none."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _BETWEEN_WORDS), "")


def _lowest_runs(words: str, length: int) -> str:
    """SQL for the lowest run hash of every ``length``-word window, in order of the windows."""
    run = min(length, _RUN)
    inner = ", ".join(f"{words}[i + {j}]" for j in range(run))
    runs = f"transform(sequence(0, size({words}) - {run}), i -> xxhash64({inner}))"
    if length == run:
        return f"if(size({words}) < {length}, array(), {runs})"
    lowest = ", ".join(f"r[i + {j}]" for j in range(length - run + 1))
    windows = f"transform(sequence(0, size({words}) - {length}), i -> least({lowest}))"
    return f"if(size({words}) < {length}, array(), transform(array({runs}), r -> {windows})[0])"


def item_windows(items: DataFrame, length: int = 10) -> DataFrame:
    """Rows (window, size, items): each different window, its words and the items that hold it.

    An item without item_id still marks words but is not listed; an item without words has none.
    """
    words = items.select("item_id", word_array(F.col("text")).alias("words")).where("size(words) > 0")
    size = f"least(size(words), {length})"
    starts = f"explode(sequence(1, size(words) - {size} + 1))"
    return (
        words.select("item_id", "words", F.expr(size).alias("size"), F.expr(starts).alias("start"))
        .groupBy(F.expr("array_join(slice(words, start, size), ' ')").alias("window"), "size")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Mark the words of documents that lie in a window of any item.

    ``docs`` needs doc_id (unique) and text, ``items`` item_id and text; other columns are
    ignored. Returns one row per document: doc_id, n_words, n_hit (words inside occurring windows)
    and items (the ids of items with such windows, as sorted strings). Null texts have no words;
    without documents there are no rows, without items no hits.
    """
    windows = stored(item_windows(items, length), "decontamination-windows")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # up to ``length``
    docs = docs.select("doc_id", "text")
    words = docs.select("doc_id", word_array(F.col("text")).alias("words"))
    if not sizes:
        return words.select(
            "doc_id", F.size("words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
            F.array().cast("array<string>").alias("items"),
        )

    own = F.split("window", " ")
    prints = None
    for n in sizes:
        of_size = windows.where(F.col("size") == n).select(own.alias("words"))
        part = of_size.select(F.expr(_lowest_runs("words", n))[0].alias("print"))
        prints = part if prints is None else prints.unionByName(part)
    prints = stored(prints.distinct(), "decontamination-prints").withColumn("known", F.lit(True))
    if prints.count() <= _BROADCAST_ROWS:
        prints = F.broadcast(prints)

    # One row without fingerprint keeps documents that have no hit.
    found = ", ".join(_lowest_runs("words", n) for n in sizes)
    marked = (
        words.select(
            "doc_id", F.size("words").cast("long").alias("n_words"),
            F.expr(f"explode(array_append(array_distinct(concat({found})), null))").alias("print"),
        )
        .join(prints, "print", "left")
        .where("known OR print IS NULL")
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("print").alias("prints"))
    )
    marked = stored(marked, "decontamination-documents")

    hit = marked.where("size(prints) > 0").select(F.col("doc_id").alias("hit_id"), "prints")
    # The list of hit documents grows with the corpus, so it isn't broadcast.
    hit = docs.join(hit.hint("merge"), docs["doc_id"] == hit["hit_id"])
    hit = hit.select("doc_id", "prints", word_array(F.col("text")).alias("words"))
    places = ", ".join(
        f"""transform(filter(transform({_lowest_runs("words", n)}, (x, i) ->
                if(array_contains(prints, x), i, null)), i -> i IS NOT NULL),
            i -> struct(i AS start, array_join(slice(words, i + 1, {n}), ' ') AS window))"""
        for n in sizes
    )
    spans = (
        hit.select("doc_id", F.expr(f"inline(concat({places}))"))
        .join(windows, "window")
        .groupBy("doc_id")
        .agg(
            F.expr("size(array_distinct(flatten(collect_list(sequence(start, start + size - 1)))))").alias("n_hit"),
            F.expr("array_sort(array_distinct(flatten(collect_set(items))))").alias("items"),
        )
    )
    return marked.join(spans, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """The documents that hold no window of any item, unchanged.

    Null and empty texts hold none and stay. Without items all documents stay; an empty table stays empty.
    """
    return drop_documents(docs, contamination(docs, items, length).where("n_hit > 0"))
