"""Training documents that repeat passages of benchmark items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Characters that separate words: ASCII but for digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Benchmark windows up to this number are sent to every task: with some hundred bytes
# each, that is at most about 50 MB. More are joined by a shuffle.
BROADCAST_WINDOWS = 500_000


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def _windows(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Each run of ``size`` words of column ``words``, for each of ``sizes``: keys, at, size, window."""
    kept = [c for c in rows.columns if c != "words"]
    size = F.explode(F.array(*map(F.lit, sizes))).alias("size") if len(sizes) > 1 else F.lit(sizes[0]).alias("size")
    last = F.size("words") - F.col("size") + 1
    places = rows.select("*", size).where(last >= 1).select("*", F.explode(F.sequence(F.lit(1), last)).alias("at"))
    return places.select(*kept, "at", "size", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("window"))


def benchmark_windows(items: DataFrame, text: str = "text", item_id: str = "item_id", size: int = 10) -> DataFrame:
    """(window, size, items): every run of ``size`` words of the items, with the items that hold it.

    An item with fewer words is one shorter window; one without words has none.
    """
    rows = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    long = _windows(rows.where(F.size("words") >= size), [size])
    short = rows.where(F.size("words") < size).select("item", F.lit(1).alias("at"), F.size("words").alias("size"), F.array_join("words", " ").alias("window"))
    return long.unionByName(short).groupBy("window", "size").agg(F.collect_set("item").alias("items"))


def _hits(docs: DataFrame, items: DataFrame, text: str, doc_id: str, item_text: str, item_id: str, size: int) -> DataFrame:
    """What ``find_contamination`` returns, and ``longest``: the words of the longest window that occurs, or null."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("words"))
    searched = benchmark_windows(items, item_text, item_id, size).cache()
    sizes = sorted(r[0] for r in searched.select("size").distinct().collect())
    few = searched.count() <= BROADCAST_WINDOWS
    found = _windows(source, sizes or [size]).join(F.broadcast(searched) if few else searched, ["window", "size"])
    covered = found.select("doc_id", "text_hash", "items", "size", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("word"))
    hits = covered.groupBy("doc_id", "text_hash").agg(F.count_distinct("word").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"), F.max("size").alias("longest"))
    rows, hits = source.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words")).alias("d"), hits.alias("h")
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_hash") == F.col("h.text_hash"))
    none = F.array().cast("array<string>")
    return rows.join(hits, same, "left").select("d.doc_id", "d.text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"), "longest")


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id", size: int = 10) -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, items) for every row of ``docs``.

    ``n_hit`` counts the words that lie inside any occurrence of a benchmark window, and
    ``items`` holds the ids of the items with occurring windows, sorted as strings. Windows
    are compared as text, so every hit is exact. A null text has no words. Repeated rows
    give repeated results; rows that repeat an id are told apart by a hash of their text.
    """
    return _hits(docs, items, text, doc_id, item_text, item_id, size).drop("longest")


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 10, short_percent: int = 0) -> DataFrame:
    """``docs`` without the documents in which a benchmark window occurs; all others stay as they are.

    An item of fewer than ``size`` words, such as a plain "yes", also stands in clean texts.
    A document in which only such items occur goes if they make up more than
    ``short_percent`` hundredths of its words.
    """
    hits = _hits(docs, items, text, doc_id, "text", "item_id", size)
    found = hits.where((F.col("longest") == size) | (F.col("n_hit") * 100 > F.col("n_words") * short_percent)).select("doc_id", "text_hash").distinct().alias("h")
    rows = docs.alias("d")
    same = F.col(f"d.{doc_id}").eqNullSafe(F.col("h.doc_id")) & (F.xxhash64(f"d.{text}") == F.col("h.text_hash"))
    return rows.join(found, same, "left_anti")
