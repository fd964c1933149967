"""Exact copies of texts, found with a Bloom filter of the digests that may occur twice.

Most texts of a corpus are unique. The first pass counts how many digests fall on each
position of a Bloom filter and keeps the positions that more than one fell on. The second
pass looks every digest up: if one of its positions is missing there, no other row has the
same text, and the row goes straight to the result. Only the other rows are shuffled and
grouped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from fieldwork.llm.saved import saved

# Positions of the filter for each of the two probes. At one bit each, all tasks together
# get at most 32 megabytes, whatever the size of the corpus. A corpus of more rows than
# positions shuffles more of its digests, with the same result.
POSITIONS = 1 << 27
# Bits of one value of the bitmap functions.
BITMAP_BITS = 32_768
# Groups with more rows are so few that they can be sent to every task.
LARGE_GROUP = 10_000
WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """The text without blanks and the control characters from tab to carriage return; null as empty."""
    return reduce(lambda left, c: F.replace(left, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _probes(positions: int) -> list[Column]:
    """The two positions of a row's digest, each in a half of its own."""
    return [F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(positions)) + i * positions for i in (0, 1)]


def _shared_positions(digests: DataFrame, positions: int) -> DataFrame:
    """(block, bits): a bitmap of the positions that more than one row falls on."""
    at = digests.select(F.explode(F.array(*_probes(positions))).alias("at")).groupBy("at").agg(F.count("*").alias("n"))
    block = F.floor(F.col("at") / BITMAP_BITS).alias("block")
    return at.where("n > 1").groupBy(block).agg(F.bitmap_construct_agg(F.col("at") % BITMAP_BITS).alias("bits"))


def _is_set(bits: Column, at: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(at % BITMAP_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.call_function("getbit", byte, (at % 8).cast("int")) == 1, F.lit(False))


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", positions: int = POSITIONS, large_group: int = LARGE_GROUP) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are identical without white space; ``text_sha256`` is the
    digest of what is left. Of equal texts the one with the most characters stays, white
    space included, then the one with the smallest id; ``keep_id`` is its id. A null text
    counts as empty and a null id as smaller than all others. Rows that repeat the id and
    length of the one that stays are marked as kept too. Other columns are ignored.
    """
    whole = F.coalesce(docs[text].cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(without_white_space(whole), 256))
    digests = saved(docs.select(docs[doc_id].cast("long").alias("doc_id"), F.char_length(whole).alias("n_chars"), digest.alias("digest")), "exact_copies")

    shared = saved(_shared_positions(digests, positions), "exact_copies")
    rows = digests
    for i, at in enumerate(_probes(positions)):
        blocks = shared.select(F.col("block").alias(f"block_{i}"), F.col("bits").alias(f"bits_{i}"))
        rows = rows.withColumn(f"at_{i}", at).join(F.broadcast(blocks), F.floor(F.col(f"at_{i}") / BITMAP_BITS) == F.col(f"block_{i}"), "left")
    perhaps = _is_set(F.col("bits_0"), F.col("at_0")) & _is_set(F.col("bits_1"), F.col("at_1"))
    rows = rows.select("doc_id", "n_chars", "digest", perhaps.alias("perhaps"))

    repeated = rows.where("perhaps").drop("perhaps")
    first = F.min(F.struct((-F.col("n_chars")).alias("longest"), "doc_id")).alias("first")
    groups = saved(repeated.groupBy("digest").agg(first, F.count("*").alias("size")), "exact_copies")
    # A group with a large share of all rows would end in one task of a shuffled join.
    large, small = groups.where(F.col("size") > large_group), groups.where(F.col("size") <= large_group)
    rest = repeated.join(F.broadcast(large.select("digest")), "digest", "left_anti")
    grouped = repeated.join(F.broadcast(large), "digest").unionByName(rest.join(small, "digest"))

    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("n_chars") == -F.col("first.longest"))
    hex_digest = F.lower(F.hex("digest")).alias("text_sha256")
    alone = rows.where("not perhaps").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), hex_digest)
    return alone.unionByName(grouped.select("doc_id", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"), stays.alias("kept"), hex_digest))
