"""Labelled pages for training the extractor: invented layouts whose article text is known.

Layouts combine the ways in which sites mark up articles and what surrounds them. Lengths
and punctuation of texts are drawn alike for articles and surroundings, because short
articles and long notices are common; what tells them apart is mostly the markup.
"""

from __future__ import annotations

import random

ARTICLE_WORD = "main"
OTHER_WORD = "rest"

# Elements around an article, as opening and closing tags; {} is filled with texts.
SURROUNDINGS = [
    ('<nav{id}><ul>', "<li><a href=x>{}</a></li>", "</ul></nav>"),
    ("<nav{id}>", "<p>{}</p>", "</nav>"),
    ('<div class="menu">', "<span>{}</span> ", "</div>"),
    ('<div class="menu"><ul>', "<li><a href=x>{}</a>", "</ul></div>"),
    ('<div id="breadcrumbs">', "<a href=x>{}</a> ", "</div>"),
    ("<header{id}>", "<div>{}</div>", "</header>"),
    ('<div class="site-header">', "<p>{}</p>", "</div>"),
    ("<footer{id}>", "<p>{}</p>", "</footer>"),
    ("<footer>&copy; ", "{} ", "</footer>"),
    ('<div id="footer">', "<span>{}</span> ", "</div>"),
    ("<aside{id}>", "<p>{}</p>", "</aside>"),
    ('<div class="sidebar widget">', "<h3>{}</h3>", "</div>"),
    ('<section class="related">', "<h2><a href=x>{}</a></h2>", "</section>"),
    ('<div class="ad">', "{} ", "</div>"),
    ('<div class="advert sponsored">', "<p>{}</p>", "</div>"),
    ('<div id="cookie-notice" role="dialog">', "<p>{}</p>", "</div>"),
    ('<div class="newsletter-signup">', "<p>{}</p>", "</div>"),
    ("<form action=x>", "<label>{}</label><input name=q>", "</form>"),
    ('<div class="share">', "<a href=x>{}</a> ", "</div>"),
]
COMMENTS = [
    ('<section id="comments">', "<p>{}</p>", "</section>"),
    ('<div class="comments">', '<div class="comment"><p>{}</p></div>', "</div>"),
    ('<div class="comments">', '<article class="comment"><p>{}</p></article>', "</div>"),
    ('<ol class="commentlist">', "<li>{}</li>", "</ol>"),
]
ARTICLES = [
    ("<article>", "</article>"),
    ("<main><article>", "</article></main>"),
    ("<main>", "</main>"),
    ('<div class="content">', "</div>"),
    ('<div id="main-content"><div class="post">', "</div></div>"),
    ('<section class="article-body">', "</section>"),
    ('<div class="entry">', "</div>"),
    ("<div>", "</div>"),
    ("", ""),
]
PARTS = ["<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<p><a href=x>{}</a> main {}</p>", "<p><a href=x>{}</a></p>", "{}<br>", "<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li></ul>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<div>{}</div>"]


def labelled_pages(count: int, seed: int = 11) -> list[str]:
    """``count`` pages in which every word of the article is ``main`` and every other word ``rest``."""
    draw = random.Random(seed)

    def text(word: str, longest: int) -> str:
        words = [word] * max(1, int(longest ** draw.random()))
        return " ".join(words) + draw.choice(["", "", ".", ".", "!", ":"])

    def surrounding(kinds: list[tuple[str, str, str]]) -> str:
        opening, item, closing = draw.choice(kinds)
        items = "".join(item.replace("{}", text(OTHER_WORD, 60)) for _ in range(draw.randint(1, 5)))
        return opening.replace("{id}", draw.choice(["", "", ' class="x"'])) + items + closing

    pages = []
    for _ in range(count):
        opening, closing = draw.choice(ARTICLES)
        plain = opening in ("", "<div>")  # nothing but its text marks such an article
        parts = [draw.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>", ""]) if not plain else ""]
        parts += [draw.choice(PARTS[:4] if plain else PARTS) for _ in range(draw.randint(1, 8))]
        texts = [part.replace("{}", text(ARTICLE_WORD, 400) if not plain else " ".join([ARTICLE_WORD] * draw.randint(25, 200)) + ".") for part in parts]
        if draw.random() < 0.2:
            texts.insert(draw.randint(1, len(texts)), surrounding(SURROUNDINGS[10:]))
        if draw.random() < 0.3:
            texts.append(surrounding(COMMENTS))
        before = "".join(surrounding(SURROUNDINGS) for _ in range(draw.randint(0, 3)))
        after = "".join(surrounding(SURROUNDINGS + COMMENTS) for _ in range(draw.randint(0, 3)))
        pages.append(f"<html><head><title>{OTHER_WORD}</title></head><body>{before}{opening}{''.join(texts)}{closing}{after}</body></html>")
    return pages
