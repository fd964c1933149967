"""Benchmark passages in documents, against a search of all windows in plain Python."""

import random
import re

from fieldwork.llm.contamination import find_contamination, remove_contaminated


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def test_hits_equal_a_plain_search(spark):
    draw = random.Random(1)
    new = lambda n: [draw.choice("abcdefg") + str(draw.randrange(9)) for _ in range(n)]
    items = [(f"item{i}", " ".join(new(draw.choice([3, 9, 10, 11, 40])))) for i in range(30)]
    items += [("item5b", items[5][1].upper() + "!"), ("empty", ""), ("null", None), ("marks", "?!")]
    docs = []
    for i in range(60):
        passage = draw.choice(items)[1] or ""
        docs.append((i, " ".join(new(draw.randrange(30))) + " -- " + passage.replace(" ", ", ") + " " + " ".join(new(5))))
    docs += [(100, None), (101, ""), (102, "x " * 30_000 + items[0][1])]
    rows = spark.createDataFrame([(i, t, "n") for i, t in docs], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in find_contamination(rows, bench).collect()}
    assert found == expected(docs, items)
    kept = {r.doc_id for r in remove_contaminated(rows, bench).collect()}
    assert kept == {i for i, (_, n, _) in found.items() if not n}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, passage), (1, passage), (1, passage), (1, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    assert sorted(r.n_hit for r in find_contamination(docs, items).collect()) == [0, 10, 10, 10]
    assert [r.text for r in remove_contaminated(docs, items).collect()] == ["clean"]
    assert remove_contaminated(docs, items.limit(0)).count() == 4
    assert find_contamination(docs.limit(0), items).count() == 0
