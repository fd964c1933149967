"""Exact copies against a dictionary of normalised texts."""

import hashlib
import random
import re

import pytest

from fieldwork.llm.exact_copies import exact_copies


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    out = []
    for text, members in groups.items():
        first = min(members)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, first[1], len(members), (n, i) == first, digest) for n, i in members]
    return sorted(out)


def made_up_texts():
    """Texts invented for the test: copies with other white space, a large group, empty and long ones."""
    draw = random.Random(3)
    texts = [draw.choice([" ", "\n", "  ", "\v\f"]).join(f"w{i}" for i in draw.choices(range(9), k=draw.randint(1, 3))) for _ in range(400)]
    texts += ["a b"] * 300 + [None, "", " \t\r\n", "a b", "a\u0085b", "ab", "x y " * 40_000, "xy " * 40_000, "É", "é", "É"]
    draw.shuffle(texts)
    return list(enumerate(texts, start=-20))


@pytest.mark.parametrize("positions, large_group", [(1 << 20, 10_000), (64, 50), (1 << 17, 2)])
def test_groups_equal_those_of_a_dictionary(spark, positions, large_group):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, i, "x", 0) for i, t in rows], "text string, doc_id long, digest string, size int").repartition(7)
    found = sorted(map(tuple, exact_copies(docs, positions=positions, large_group=large_group).collect()))
    assert found == expected(rows)


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "a b"), (4, "a b"), (7, "ab"), (None, "c"), (2, "c"), (1, "d")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_copies(docs).collect())
    assert found == [(0, 0, 2, True), (1, 1, 1, True), (2, 0, 2, False), (4, 4, 3, True), (4, 4, 3, True), (7, 4, 3, False)]
    assert exact_copies(docs.limit(0)).count() == 0
