"""Groups of words that are spelling variants of one another.

Words that differ by one letter are found by walking all words through a trie of the
vocabulary at the same time. The trie is a table of edges and the walk a join for each
level: a state is a word, its place in the trie, and whether the one edit has been made.
A state that has made its edit and arrives at the end of a word has found a neighbour.

Every word is entered twice, from its start and from its end. Two words with one edit
between them agree in the first half or in the last one, so states start half-way down,
where few words share a node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from fieldwork.llm.saved import saved

LETTERS = "A-Za-zÀ-ÿ"
# Marks of the two directions and of the end of a word; they are no letters and sort before them.
FORWARD, BACKWARD, END = "+", "-", "."


def letter_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_letters: int = 1) -> DataFrame:
    """(doc_id, word) for every run of at least ``min_letters`` Latin letters of the texts; only A-Z are lower-cased."""
    found = F.explode(F.regexp_extract_all(docs[text].cast("string"), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0)))
    runs = docs.select(docs[doc_id].alias("doc_id"), found.alias("word"))
    return runs.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _letters(path: Column, start: int, count: int | None = None) -> Column:
    """Part of a path from letter ``start``, counted from 0 after the mark of the direction."""
    return F.substring(path, F.lit(start + 2), F.lit((1 << 31) - 1 if count is None else count))


def _paths(words: DataFrame) -> DataFrame:
    """(path, first, start): each word in both directions, the first depth of its edges and of its own walk."""
    length = F.char_length("word")
    half, rest = F.floor(length / 2), F.ceil(length / 2)
    forward = F.struct(F.concat(F.lit(FORWARD), "word", F.lit(END)).alias("path"), F.floor((length - 1) / 2).alias("first"), half.alias("start"))
    backward = F.struct(F.concat(F.lit(BACKWARD), F.reverse("word"), F.lit(END)).alias("path"), half.alias("first"), rest.alias("start"))
    return words.select(F.inline(F.array(forward, backward)))


def _edges(paths: DataFrame, depth: int) -> DataFrame:
    """(node, letter, after, words, leaf): two letters that follow a node of this depth.

    ``words`` is the number of words that go on like this. If it is one, ``leaf`` names the word.
    """
    through = paths.where((F.col("first") <= depth) & (F.char_length("path") > depth + 1))
    steps = through.select(F.xxhash64(_letters(F.col("path"), -1, depth + 1)).alias("node"), _letters(F.col("path"), depth, 1).alias("letter"), _letters(F.col("path"), depth + 1, 1).alias("after"), F.xxhash64("path").alias("leaf"))
    return steps.groupBy("node", "letter", "after").agg(F.count("*").alias("words"), F.min("leaf").alias("leaf"))


def _step(states: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """What the states (path, target, ending) of this depth turn into: the same with ``found``.

    ``target`` is null until the edit is made and is then the only word that the state can
    end in. A state without an edit moves one letter down, as long as other words share its
    node, and tries every letter in place of its next one and before it. A state with an
    edit moves two letters down. Of two words of equal length only the smaller one looks
    for the other, and of two of different length the shorter one.
    """
    path, target = F.col("path"), F.col("target")
    own, at = _letters(path, depth, 1), F.coalesce(target, path)
    edited = target.isNotNull()
    replace = F.when(edited | (own != END), _letters(at, depth + 1, 1))
    insert = F.when(~edited, own)
    ways = F.array(F.struct(replace.alias("after"), F.lit(False).alias("inserts")), F.struct(insert.alias("after"), F.lit(True).alias("inserts")))
    asked = states.select("path", "target", "ending", F.xxhash64(_letters(at, -1, depth + 1)).alias("node"), F.inline(ways)).where("after is not null")

    letter, before = F.col("letter"), _letters(path, -1, depth + 1)
    same = letter == _letters(at, depth, 1)
    candidate = F.when(F.col("inserts"), F.concat(before, letter, _letters(path, depth))).otherwise(F.concat(before, letter, _letters(path, depth + 1)))
    follows = F.when(edited, same).when(F.col("inserts"), ~same & (letter != END)).otherwise(F.when(same, ~F.col("ending")).otherwise(letter > own))
    walks = ~edited & ~F.col("inserts") & same
    moved = asked.join(edges, ["node", "after"]).where(follows)
    moved = moved.select("path", F.when(walks, None).otherwise(F.coalesce(target, candidate)).alias("target"), (F.col("words") == 1).alias("alone"), "leaf")
    # A single word below the node is the target or not; there is no need to walk on to its end.
    known = moved.where(F.col("target").isNull() | ~F.col("alone") | (F.xxhash64("target") == F.col("leaf")))
    return known.select("path", "target", F.col("alone").alias("ending"), (F.col("target").isNotNull() & F.col("alone")).alias("found"))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of words that differ by one inserted, deleted or replaced letter, in both orders.

    ``words`` has distinct words of letters in its column ``word``. The number of joins is
    that of the levels on which different words still share a beginning of more than half.
    """
    paths = saved(_paths(words), "spelling_variants")
    starts = sorted(r.start for r in paths.select("start").distinct().collect())
    none = saved(paths.limit(0).select("path", F.col("path").alias("target"), F.lit(False).alias("ending"), F.lit(False).alias("found")), "spelling_variants")
    levels = {}
    depth = starts[0] if starts else None
    while depth is not None:
        entering = paths.where(F.col("start") == depth).select("path", F.lit(None).cast("string").alias("target"), F.lit(False).alias("ending"))
        walking = levels.get(depth - 1, none).where("target is null").drop("found")
        edited = levels.get(depth - 2, none).where("target is not null and not found").drop("found")
        levels[depth] = saved(_step(entering.unionByName(walking).unionByName(edited), _edges(paths, depth), depth), "spelling_variants")
        open_states = levels[depth].where("not found").isEmpty() and levels.get(depth - 1, none).where("target is not null and not found").isEmpty()
        depth = next((s for s in starts if s > depth), None) if open_states else depth + 1

    def word(path: str) -> Column:
        letters = F.substring(path, F.lit(2), F.char_length(path) - 2)
        return F.when(F.col(path).startswith(BACKWARD), F.reverse(letters)).otherwise(letters)

    found = reduce(DataFrame.unionByName, [level.where("found") for level in levels.values()], none)
    pairs = found.select(word("path").alias("a"), word("target").alias("b"))
    return pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"))))).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) lead to in the end. Each round doubles the steps taken."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "spelling_variants")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(reached.join(onward, "root", "left"), "spelling_variants")
        if further.where("next is not null").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, word: str = "word", min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every different word of ``words``.

    ``words`` has one row for each occurrence. Words with fewer than ``min_letters`` letters
    or ``min_count`` occurrences are left out, and so are nulls; other columns are ignored.
    Two words are near if one inserted, deleted or replaced letter turns one into the other;
    ``n_near`` counts the near words. A word's ``form`` is the near word with the most
    occurrences, the smallest one on ties, if it has at least ``times`` as many as the word
    itself. ``root`` is where the forms lead to, from one to the next; a word without a form
    is its own. Nodes of the trie are told apart by 64-bit hashes.
    """
    counted = words.select(words[word].alias("word")).where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    counted = saved(counted.where(F.col("n") >= min_count), "spelling_variants")
    near = neighbours(counted.select("word")).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), "near"))
    about = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    rows = counted.join(about, "word", "left")
    has_form = -F.col("best.fewer") >= times * F.col("n")
    rows = saved(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.fewer")).alias("form_n")), "spelling_variants")
    return rows.join(_last_forms(rows.where("form is not null")), "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
