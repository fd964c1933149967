"""Main text of web pages, by a linear-chain conditional random field over their text blocks."""

from __future__ import annotations

import math
import random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldwork.llm.labelled_pages import ARTICLE_WORD, labelled_pages
from fieldwork.llm.page_blocks import FEATURE, page_blocks
from fieldwork.llm.spans import add_from_text


class BlockTagger(NamedTuple):
    """Weights that speak for article text, by feature, and for each step from label to label.

    Label 1 is article text, label 0 everything else. ``steps[a][b]`` is the weight of b after a.
    """

    weights: list[float]
    steps: list[list[float]]


def _add(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def _gradient(scores: list[float], labels: list[int], steps: list[list[float]]) -> tuple[list[float], list[list[float]]]:
    """What the field expects less what is true: of label 1 at each block, and of each step."""
    n = len(scores)
    ahead, back = [(0.0, scores[0])], [(0.0, 0.0)] * n
    for s in scores[1:]:
        a, b = ahead[-1]
        ahead.append((_add(a + steps[0][0], b + steps[1][0]), s + _add(a + steps[0][1], b + steps[1][1])))
    for i in range(n - 2, -1, -1):
        a, b = back[i + 1][0], back[i + 1][1] + scores[i + 1]
        back[i] = _add(a + steps[0][0], b + steps[0][1]), _add(a + steps[1][0], b + steps[1][1])
    total = _add(*ahead[-1])
    error = [math.exp(ahead[i][1] + back[i][1] - total) - labels[i] for i in range(n)]
    moves = [[0.0, 0.0], [0.0, 0.0]]
    for i in range(1, n):
        for a in (0, 1):
            for b in (0, 1):
                moves[a][b] += math.exp(ahead[i - 1][a] + steps[a][b] + b * scores[i] + back[i][b] - total)
        moves[labels[i - 1]][labels[i]] -= 1
    return error, moves


def fit_block_tagger(pages: int = 1500, epochs: int = 6, rate: float = 0.2, decay: float = 1e-4, seed: int = 11) -> BlockTagger:
    """Train the field on ``pages`` labelled pages by stochastic gradient descent on its likelihood."""
    examples = []
    for html in labelled_pages(pages, seed):
        blocks = page_blocks(html)
        examples.append(([np.array(b.features) for b in blocks], [int(ARTICLE_WORD in b.text) for b in blocks]))
    weights, steps = np.zeros(len(FEATURE)), [[0.0, 0.0], [0.0, 0.0]]
    draw = random.Random(seed)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for features, labels in draw.sample(examples, len(examples)):
            error, moves = _gradient([float(weights[f].sum()) for f in features], labels, steps)
            weights *= 1 - step * decay
            for f, e in zip(features, error):
                weights[f] -= step * e
            steps = [[s - step * m for s, m in zip(row, move)] for row, move in zip(steps, moves)]
    return BlockTagger(weights.tolist(), steps)


def best_labels(tagger: BlockTagger, features: list[list[int]]) -> list[int]:
    """The most likely labels of a page's blocks together (Viterbi)."""
    weights, ((stay0, enter), (leave, stay1)) = tagger.weights, tagger.steps
    rest = main = 0.0
    came: list[tuple[int, int]] = []
    for k, own in enumerate(features):
        score = sum([weights[f] for f in own])
        if k:
            came.append((int(main + leave > rest + stay0), int(main + stay1 > rest + enter)))
            rest, main = max(rest + stay0, main + leave), max(rest + enter, main + stay1) + score
        else:
            main = score
    labels = [int(main > rest)] if features else []
    for choice in reversed(came):
        labels.append(choice[labels[-1]])
    return labels[::-1]


def main_text(tagger: BlockTagger, html: str) -> str:
    """The article of a page: its blocks in order, joined by blanks."""
    blocks = page_blocks(html)
    labels = best_labels(tagger, [b.features for b in blocks])
    return " ".join(b.text for b, label in zip(blocks, labels) if label)


def extract_main_text(pages: DataFrame, tagger: BlockTagger, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``: the main text of each whole page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out, character references are decoded, and white space is one blank.
    A null or empty page, or one without an article, has an empty text. Broken markup is
    read as far as it goes. A column named ``text`` is replaced.
    """

    def make():
        return lambda texts: [pa.array([main_text(tagger, t) for t in texts], pa.string())]

    return add_from_text(pages, html, "text string", make, keep)
