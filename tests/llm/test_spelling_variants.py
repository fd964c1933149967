"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from fieldwork.llm.spelling_variants import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and b[at + 1 :] == a[at + (len(a) == len(b)) :]


def expected(words, min_letters, min_count=2):
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if len(w) >= min_letters and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, n[w], len(near[w]), form[w] or "", n.get(form[w], 0), root(w)) for w in n)


def found(spark, words, **options):
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, root string").repartition(5)
    return sorted((r.word, r.n, r.n_near, r.form or "", r.form_n or 0, r.root) for r in spelling_variants(table, **options).collect())


def made_up_words():
    """Words invented for the test: few letters, so that many are near each other, and chains of ever rarer forms."""
    draw = random.Random(6)
    words = ["".join(draw.choices("abé", k=draw.randint(3, 8))) for _ in range(900)]
    words += ["abcdefgh"] * 2000 + ["abcdefgx"] * 200 + ["abcdefx"] * 20 + ["abcdfx"] * 2
    words += ["aaaaaaa"] * 30 + ["aaaaaaaa"] * 3 + ["ÿaaaaaaa"] * 3 + ["z" * 90] * 2 + ["z" * 45 + "y" + "z" * 45] * 2 + [None, "", "a", "a", "b", "b", "ab", "ab"]
    return words


def test_variants_equal_those_of_all_pairs(spark):
    words = made_up_words()
    assert found(spark, words, min_letters=1) == expected(words, 1)


def test_no_words(spark):
    assert found(spark, ["short", None, "aloneword"]) == []


def test_runs_of_letters(spark):
    texts = ["Élan vital; don't Iİx", None, "", "123 ..", "ABc9ÀÿŸz", "q" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lower = lambda s: "".join(c.lower() if c.isascii() else c for c in s)
    for least in (1, 3):
        runs = [(i, lower(r)) for i, t in enumerate(texts) for r in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(r) >= least]
        assert sorted(map(tuple, letter_runs(docs, min_letters=least).collect())) == sorted(runs)
