"""Documents that share most of their word shingles, and the groups that such links form.

The join is a prefix-filtering one. The shingles of all documents have one order, rare ones
first. Two sets can only be similar enough if they share a shingle among the first quarter
or so of either, so only these prefixes are joined. Length, position and sketches of the whole
sets rule out most of the pairs found, and the sets of the others are compared once.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fieldwork.llm.components import linked_groups
from fieldwork.llm.saved import saved
from fieldwork.llm.shingles import shingle_hashes
from fieldwork.llm.spans import byte_slices, mixed

# Counters for how common shingles are. Several shingles share one, which may put a rare
# shingle later in the order but never changes what is found.
COUNTERS = 1 << 18
# Each set has a sketch of 2^11 bits, one for each value that the first bits of its hashes
# take. A bit that only one of two sets has stands for a shingle that the other lacks, which
# bounds what they have in common. Sets of up to some thousand shingles leave enough bits free.
SKETCH_BITS = 11
# The first shingles of all sets are joined in so many parts, one after the other. Only the part
# at work needs disk for its shuffle.
PARTS = 4


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles of the whole corpus fall on each counter."""

    def run(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, data, offsets in byte_slices(batch.column(0)):
                hashes, _ = shingle_hashes(data, offsets, size)
                total += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["counter", "n"])

    found = texts.select("text").mapInArrow(run, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    return counts


def _fingerprint(shingles: np.ndarray) -> int:
    """One number for a set of distinct shingles, whatever their order."""
    total = mixed(shingles + np.uint64(0x632BE59BD9B4E019)).sum(dtype=np.uint64)
    return int(mixed(np.array([total + np.uint64(len(shingles))]))[0].astype(np.int64))


def _prefixes(texts: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """For each document: fingerprint of its set, its size, its first shingles and its sketch.

    Only the first of several equal sets of a task has its shingles; the others have null.
    """
    schema = "doc_id long, set long, n long, first array<long>, sketch array<long>"

    def run(batches):
        seen = set()
        for batch in batches:
            for start, stop, data, offsets in byte_slices(batch.column(1)):
                hashes, bounds = shingle_hashes(data, offsets, size)
                sets, sizes, firsts, sketches = [], [], [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = np.unique(hashes[a:b])
                    n = len(own)
                    name = _fingerprint(own) if n else None
                    sets.append(name)
                    sizes.append(n)
                    if not n or name in seen:
                        firsts.append(None)
                        sketches.append(None)
                        continue
                    seen.add(name)
                    order = np.argsort(counts[(own % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")
                    firsts.append(own[order[: n - -(-percent * n // 100) + 1]].astype(np.int64))
                    bits = np.zeros(1 << SKETCH_BITS, bool)
                    bits[own >> np.uint64(64 - SKETCH_BITS)] = True
                    sketches.append(np.packbits(bits).view(np.int64))
                arrays = [pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()), pa.array(firsts, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), *arrays], names=names)

    names = [c.split()[0] for c in schema.split(", ")]
    return texts.mapInArrow(run, schema)


def _whole_sets(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(set, shingles) of the documents whose set is ``wanted``, and perhaps of a few others.

    The wanted names are sent to the tasks as a bitmap of fixed size. It may let more sets
    through than are wanted, the more the larger the corpus, and the join that follows
    leaves these out.
    """
    bits = 1 << 23
    slot = F.pmod("set", F.lit(bits))
    words = wanted.groupBy(F.floor(slot / 64).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(set, {bits}) % 64 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, np.uint64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.uint64)

    def run(batches):
        seen = set()
        for batch in batches:
            for _, _, data, offsets in byte_slices(batch.column(0)):
                hashes, bounds = shingle_hashes(data, offsets, size)
                names, sets = [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = np.unique(hashes[a:b])
                    if not len(own) or (name := _fingerprint(own)) in seen:
                        continue
                    at = name % bits
                    if int(bitmap[at // 64]) >> (at % 64) & 1:
                        seen.add(name)
                        names.append(name)
                        sets.append(own.astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["set", "shingles"])

    return texts.select("text").mapInArrow(run, "set long, shingles array<long>").join(wanted, "set", "left_semi").dropDuplicates(["set"])


def _place(at: Column, n: Column) -> Column:
    """A shingle's place in its set and the size of the set in one number, so that less is shuffled."""
    return F.shiftleft(at.cast("long"), 32) + n


def _may_match(x: Column, y: Column, percent: int) -> Column:
    """Whether two sets that share a shingle at these places can be similar enough.

    Their sizes have to be close. At most the shorter beginning, the shingle itself and the
    shorter end are common to both.
    """
    (at_x, n_x), (at_y, n_y) = [(F.shiftright(place, 32), place.bitwiseAND(F.lit((1 << 32) - 1))) for place in (x, y)]
    close = F.least(n_x, n_y) * 100 >= F.greatest(n_x, n_y) * percent
    common = F.least(at_x, at_y) + 1 + F.least(n_x - 1 - at_x, n_y - 1 - at_y)
    return close & (common * (100 + percent) >= (n_x + n_y) * percent)


def _sketches(sets: DataFrame) -> DataFrame:
    """(id, detail) for each different set; ``detail`` has its size, its sketch and the number of bits set in it."""
    filled = F.aggregate("sketch", F.lit(0), lambda total, word: total + F.bit_count(word))
    once = sets.where(F.col("sketch").isNotNull()).select("set", "n", "sketch").dropDuplicates(["set"])
    return saved(once.select(F.col("set").alias("id"), F.struct("n", "sketch", filled.alias("filled")).alias("detail")), "near_duplicates")


def _alike(x: Column, y: Column, percent: int) -> Column:
    """Whether two sets can be similar enough by their details."""
    words = [(F.get(x["sketch"], F.lit(i)), F.get(y["sketch"], F.lit(i))) for i in range((1 << SKETCH_BITS) // 64)]
    shared = reduce(add, (F.bit_count(a.bitwiseAND(b)) for a, b in words))
    # Each bit that the other lacks stands for at least one shingle that it lacks.
    common = shared + F.least(x["n"] - x["filled"], y["n"] - y["filled"])
    return common * (100 + percent) >= (x["n"] + y["n"]) * percent


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Of the distinct pairs (a, b) of sets, those that are similar enough."""
    a, b = [sketches.select(F.col("id").alias(end), F.col("detail").alias(f"about_{end}")) for end in "ab"]
    likely = pairs.join(a, "a").join(b, "b").where(_alike(F.col("about_a"), F.col("about_b"), percent))
    likely = likely.select("a", "b", F.col("about_a.n").alias("n_a"), F.col("about_b.n").alias("n_b"))
    likely = saved(likely, "near_duplicates")
    wanted = likely.select(F.col("a").alias("set")).unionByName(likely.select(F.col("b").alias("set"))).distinct()
    whole = saved(_whole_sets(texts, wanted, size), "near_duplicates")
    both = likely.join(whole.select(F.col("set").alias("a"), F.col("shingles").alias("in_a")), "a").join(whole.select(F.col("set").alias("b"), F.col("shingles").alias("in_b")), "b")
    common = F.size(F.array_intersect("in_a", "in_b"))
    return both.where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent).select("a", "b")


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if the sets of their ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. ``component_id`` is the smallest doc_id
    that links lead to, the document's own included. A text with fewer words is one shingle.
    Null texts and texts without words have no shingles and are linked with nothing. Rows
    with a null id link others but name no group; a group of such rows has a null name. Rows
    that repeat an id are judged by their own text. Other columns are ignored. Shingles and
    sets are told apart by 64-bit hashes.
    """
    texts = _texts(docs, doc_id, text)
    sets = saved(_prefixes(texts, size, percent, _shingle_counts(texts, size)), "near_duplicates")

    places = sets.where(F.col("first").isNotNull()).select("set", "n", F.posexplode("first").alias("at", "shingle"))
    places = places.select(F.col("shingle").alias("bucket"), F.col("set").alias("id"), _place(F.col("at"), F.col("n")).alias("about"))
    sketches = _sketches(sets)
    groups = linked_groups(
        [places.where(F.col("bucket").bitwiseAND(F.lit(PARTS - 1).cast("long")) == part) for part in range(PARTS)],
        lambda x, y: _may_match(x, y, percent),
        lambda pairs: _verified(pairs, sketches, texts, size, percent),
        sketches,
        lambda x, y: _alike(x, y, percent),
    )
    rows = sets.select("doc_id", "n", "set").join(groups.withColumnRenamed("id", "set"), "set", "left")
    rows = rows.withColumn("group", F.coalesce("component", "set"))
    names = rows.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("name"))
    named = rows.join(names, "group", "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("name")).alias("component_id"))
