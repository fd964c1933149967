"""Near duplicates against a comparison of all pairs, and graph components against a search."""

import random
import re

from fieldwork.llm import near_duplicates
from fieldwork.llm.components import connected_components, linked_groups
from fieldwork.llm.near_duplicates import near_duplicate_groups


def shingles(text, size=5):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_of(names, links):
    """The smallest name that links lead to, for each name."""
    root = {n: n for n in names}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in names}


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), g) for i, g in groups_of(ids, links).items()}


def made_up_texts():
    """Texts invented for the test: chains of edited copies, exact copies, short and odd ones."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.choice([3, 5, 6, 12, 60, 90]))
        for _ in range(draw.randint(1, 8)):
            texts.append(" ".join(words))
            words = words[:]
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
    texts += ["", None, " \t\n", "One two", "one  TWO", "É a b c d e", "é a b c d e", "x" * 5000, "a " * 3000, "a " * 4000]
    return list(enumerate(texts, start=100))


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n long, component string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == expected(rows)


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (3, text), (9, "other")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert found == [(0, 3), (3, 3), (4, 3), (4, 3), (9, 9)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(1000, i) for i in range(1001, 1200)]
    edges = chain + star + [(5, 5), (None, 3), (70, 71), (71, 70)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    known = [e for e in edges if None not in e and e[0] != e[1]]
    assert found == groups_of({x for e in known for x in e}, known)


def test_shingles_are_joined_in_parts_that_share_none(spark, monkeypatch):
    parts = []

    def watched(places, *rest):
        parts.extend({r.bucket for r in place.collect()} for place in places)
        return linked_groups(places, *rest)

    monkeypatch.setattr(near_duplicates, "linked_groups", watched)
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicate_groups(docs).where("doc_id <> component_id").count() == 0
    assert sum(map(len, parts)) == len(set().union(*parts)) > 0
    assert max(map(len, parts)) < sum(map(len, parts)) * 0.6
