"""Vector search, URL verdicts, languages and page text."""

import random
import re
from itertools import product

import numpy as np
import pytest

from fieldwork.llm import html_text, language, url_filter, vector_search
from fieldwork.llm.labelled_pages import labelled_pages
from fieldwork.llm.page_blocks import FEATURE, page_blocks


@pytest.mark.parametrize("blocks", [{}, {"query_block": 10, "data_block": 150}])
def test_best_inner_products_equal_a_full_scan(spark, blocks):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-50, 50, (700, 6))
    vectors[100:400] = vectors[7]
    vectors[500:520] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(6)
    found = sorted(map(tuple, vector_search.top_inner_products(table, "vec_id % 20 = 0", k=10, **blocks).collect()))
    expected = []
    for q in range(0, 700, 20):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected += [(q, k, int(i), int(scores[i])) for k, i in enumerate(order, 1)]
    assert found == expected


def test_clustered_vectors_are_not_all_compared():
    draw = np.random.default_rng(9)
    data = np.repeat(draw.integers(-1000, 1000, (30, 16)), 200, axis=0) + draw.integers(-9, 10, (6000, 16)).astype(float)
    data = data[draw.permutation(6000)]
    search = vector_search.DualSearch(np.arange(300), data[:300], np.arange(6000), data, 10)
    scores = data[:300] @ data.T
    scores[np.arange(300), np.arange(300)] = -np.inf
    assert (search.best == -np.sort(-scores, axis=1)[:, :10]).all()
    assert search.compared < scores.size / 3


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [0, 1])], "vec_id long, vector array<long>")
    found = sorted(map(tuple, vector_search.top_inner_products(table, "vec_id = 0").collect()))
    assert found == [(0, 1, 1, 11), (0, 2, 2, 2)]
    assert vector_search.top_inner_products(table, "vec_id = 9").count() == 0
    assert vector_search.top_inner_products(table.limit(0), "vec_id = 0").count() == 0


def test_url_verdicts(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("bad.com", "/en/", "block")]
    cases = {
        "http://WWW.Bad.com/en/a?b": ("www.bad.com", "/en/a", "bad.com/en/", "block"),
        "http://notbad.com/en/porn": ("notbad.com", "/en/porn", "com/", "allow"),
        "http://a.org/porn": ("a.org", "/porn", None, "block"),
        "http://a.org/casino": ("a.org", "/casino", None, "allow"),
        "http://a.org/casino/casino": ("a.org", "/casino/casino", None, "allow"),
        "http://casino.org/?free": ("casino.org", "/", None, "block"),
        "http://essex.org/sussex#x": ("essex.org", "/sussex", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == cases
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def made_up_languages(count, seed):
    """Texts of two invented languages with their own syllables."""
    draw = random.Random(seed)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["gre", "sch", "und", "ig"]}
    word = lambda s: "".join(draw.choices(s, k=draw.randint(1, 4)))
    return [(i, " ".join(word(syllables[lang]) for _ in range(draw.randint(5, 40))), lang) for i, lang in enumerate(draw.choices(["aa", "bb"], k=count))]


def test_languages_of_unseen_texts(spark):
    schema = "doc_id long, text string, lang string"
    model = language.fit_language_model(spark.createDataFrame(made_up_languages(300, 1) + [(None, "x", "aa"), (900, None, "aa"), (901, "x", None)], schema))
    unseen = made_up_languages(300, 2)
    found = language.identify_languages(spark.createDataFrame(unseen, schema), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 295
    assert all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "123 !", None), (4, "kalomi " * 50_000, None)], schema)
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in language.identify_languages(odd, model).collect()}
    assert found == {1: ("und", True), 2: ("und", True), 3: ("und", True), 4: ("aa", False)}


@pytest.mark.parametrize("rows", [60, 300, 3000])
def test_unknown_language_is_rejected_at_every_size(spark, rows):
    schema = "doc_id long, text string, lang string"
    model = language.fit_language_model(spark.createDataFrame(made_up_languages(rows, 1), schema))
    known = [text for _, text, _ in made_up_languages(1000, 2)]
    assert language.predict(model, known)[2].mean() <= 0.02
    assert language.predict(model, ["zovy prex waff " * n for n in range(2, 20)])[2].all()


def test_model_without_labelled_rows_knows_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.fit_language_model(docs)).first()
    assert (found.lang_pred, found.score) == ("und", 0.0)


def test_article_without_its_surroundings(spark):
    article = "A river runs through the old town and people walk along it every evening."
    page = f"""<html><head><title>Town</title><style>p {{}}</style><script>var a = "<p>no</p>";</script></head><body>
    <nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
    <article><h1>The &amp; river</h1><p>{article}</p><p>{article.replace("river", "narrow   path")}</p></article>
    <footer><p>Copyright 2020. All rights reserved.</p></footer></body></html>"""
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", None), (4, "<div" * 2000, None)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(pages, html_text.fit_block_tagger()).collect()}
    assert found[1] == f"The & river {article} {article.replace('river', 'narrow path')}"
    assert found[2] == found[3] == ""


def test_long_lists_without_end_tags_end_with_their_parent():
    options = "<select>" + "<option>Country" * 300 + "</select>"
    cells = "<aside><table>" + "<tr><td>Cell<td>Next" * 300 + "</table></aside>"
    terms = "<aside><dl>" + "<dt>Term<dd>Meaning" * 300 + "</dl></aside>"
    wrapped = "<aside>" + "<div>Open" * 300 + "</aside>"
    for before in (options, cells, terms, wrapped):
        last = page_blocks(f"<main>{before}<p>The article.</p></main>")[-1]
        assert last.text == "The article."
        assert FEATURE["in main"] in last.features
        assert not {FEATURE["in aside"], FEATURE["in dd"], FEATURE["in table"]} & set(last.features)
    nested = page_blocks("<table><tr><td><table><tr><td>Inner</table>Outer<td>Next</table>After")
    assert [(b.text, FEATURE["in table"] in b.features) for b in nested] == [("Inner", True), ("Outer", True), ("Next", True), ("After", False)]


def test_tagger_on_pages_it_has_not_seen():
    tagger = html_text.fit_block_tagger()
    found = expected = wrong = 0
    for page in labelled_pages(200, seed=99):
        words = html_text.main_text(tagger, page).split()
        found += sum(w.startswith("main") for w in words)
        wrong += sum(w.startswith("rest") for w in words)
        expected += len(re.findall(r"\bmain\b", re.sub(r"<[^>]*>", " ", page)))
    assert found >= 0.97 * expected
    assert wrong <= 0.03 * expected


def test_words_in_a_span_and_formulas_stay_in_the_article():
    tagger = html_text.fit_block_tagger()
    start = "The committee met in the old town hall and talked about the bridge for a long time"
    other = "<p>People walk along the river every evening and look at the boats that pass by.</p>"
    for inside, text in (("<span class='comment sponsored'>it said</span>", "it said"), ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math>", "x=2")):
        page = f"<body><nav><a href='/'>Home</a></nav><article>{other}<p>{start}, {inside}.</p>{other}</article><footer>Imprint</footer></body>"
        assert f"{start}, {text}." in html_text.main_text(tagger, page)
    comments = "<p><span class='comment'>I liked this one, thank you very much.</span></p>"
    assert FEATURE["hint comment"] in page_blocks(comments)[0].features


def test_best_labels_equal_those_of_all_labelings():
    draw = random.Random(7)
    for n in range(9):
        weights = [draw.gauss(0, 2) for _ in range(6)]
        tagger = html_text.BlockTagger(weights, [[draw.gauss(0, 2) for _ in range(2)] for _ in range(2)])
        blocks = [draw.sample(range(6), 2) for _ in range(n)]

        def score(labels):
            own = sum(weights[f] for block, label in zip(blocks, labels) if label for f in block)
            return own + sum(tagger.steps[a][b] for a, b in zip(labels, labels[1:]))

        found = html_text.best_labels(tagger, blocks)
        assert len(found) == n and abs(score(found) - max(map(score, product((0, 1), repeat=n)))) < 1e-9
