"""Language identification from hashed subwords, with calibrated rejection.

A text is the average of learned vectors of its hashed subwords (two to four characters
inside a word or at its edge), followed by a linear softmax over the languages. Training is
stochastic gradient descent in numpy on a bounded sample of labelled rows. A temperature
fitted on held-back rows of the sample makes the scores match the share of right answers,
and the same rows give the score below which an answer is rejected.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fieldwork.llm.spans import add_from_text, code_points

UNKNOWN = "und"
BUCKETS = 1 << 17
SUBWORDS = (2, 3, 4)
# Labelled rows of each language that the model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 800


class LanguageModel(NamedTuple):
    """Scores of each subword bucket for each language, and what calibration found."""

    languages: list[str]
    scores: np.ndarray  # languages x (buckets + 1); the last bucket is for what is no subword
    bias: np.ndarray
    temperature: float
    threshold: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subword_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the subwords that start at each character, for each length; text starts; letters.

    Each text is lower-cased and led by a blank. Characters that are no letters count as
    blanks, and spans with a blank inside go to the extra bucket.
    """
    joined, codes, offsets = code_points([" " + t.lower() for t in texts])
    letter = _letters()[codes]
    values = np.where(letter, codes, 0).astype(np.uint32)
    values = np.concatenate([values, np.zeros(4, np.uint32)])
    inside = np.concatenate([letter, np.zeros(4, bool)])
    n = len(codes)
    found, running = [], values[:n].copy()
    middle = np.ones(n, bool)
    for size in range(2, max(SUBWORDS) + 1):
        running = running * np.uint32(0x01000193) + values[size - 1 : size - 1 + n]
        middle = middle & inside[size - 2 : size - 2 + n] if size > 2 else middle
        valid = middle if size > 2 else letter | inside[1 : n + 1]
        if size in SUBWORDS:
            mixed = running * np.uint32(0x9E3779B1) + np.uint32(size)
            mixed ^= mixed >> np.uint32(15)
            found.append(np.where(valid, mixed % np.uint32(BUCKETS), BUCKETS).astype(np.int32))
    return found, offsets[:-1], letter


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def predict(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, calibrated score and rejection of each whole text."""
    spans, starts, letter = subword_buckets(texts)
    sizes = np.zeros(len(texts))
    for buckets in spans:
        sizes += np.add.reduceat((buckets < BUCKETS).astype(np.int64), starts)
    totals = np.zeros((len(texts), len(model.languages)))
    for k in range(len(model.languages)):
        for buckets in spans:
            totals[:, k] += np.add.reduceat(model.scores[k][buckets], starts, dtype=np.float64)
    known = np.add.reduceat(letter.astype(np.int64), starts) > 0
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    chances = _softmax((totals / np.maximum(sizes, 1)[:, None] + model.bias) / model.temperature)
    best = chances.argmax(axis=1)
    score = np.where(known, chances[np.arange(len(texts)), best], 0.0)
    names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
    return names, score, ~known | (score < model.threshold)


def _threshold(right: np.ndarray, share: float) -> float:
    """The score below which about ``share`` of all right answers lie, given the scores of some.

    A small share of a small sample is less than one row. So the tail is taken from the
    lowest tenth, or ten rows: there, log-odds thin out exponentially. One more step is
    added to those seen, which keeps the threshold low while there are few rows.
    """
    if not len(right):
        return 0.0
    odds = np.sort(np.log(np.maximum(right, 1e-12)) - np.log(np.maximum(1 - right, 1e-12)))
    n = min(len(odds), max(10, len(odds) // 10))
    step = ((odds[n - 1] - odds[:n]).sum() + 1) / n
    return float(1 / (1 + np.exp(step * np.log(max(1.0, n / len(odds) / share)) - odds[n - 1])))


def _sample(docs: DataFrame, text: str, lang: str, doc_id: str, per_language: int) -> list[tuple[str, int, np.ndarray, np.ndarray]]:
    """(language, hash, buckets, weights) of up to ``per_language`` texts of each language.

    Rows are taken in the order of a hash of their id. Only the ids are ranked; texts are
    read for the chosen rows and leave their task as counts of subword buckets.
    """
    keys = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(doc_id).isNotNull())
    draw = F.xxhash64(F.col(doc_id), F.lit("language sample"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id"))
    chosen = keys.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), draw.alias("draw")).withColumn("rank", rank).where(F.col("rank") <= per_language)
    chosen = chosen.select("id", "lang", "draw").distinct()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).join(F.broadcast(chosen), ["id", "lang"])

    def make():
        def derive(texts: list[str]) -> list[pa.Array]:
            spans, starts, _ = subword_buckets(texts)
            buckets, weights = [], []
            ends = np.append(starts[1:], len(spans[0]))
            for a, b in zip(starts.tolist(), ends.tolist()):
                own = np.concatenate([s[a:b] for s in spans])
                found, counts = np.unique(own[own < BUCKETS], return_counts=True)
                buckets.append(found.astype(np.int32))
                weights.append((counts / max(1, counts.sum())).astype(np.float32))
            return [pa.array(buckets, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))]

        return derive

    found = add_from_text(rows, "text", "buckets array<int>, weights array<float>", make, ["lang", "draw"]).toArrow()
    lists = [found.column(c).combine_chunks() for c in ("buckets", "weights")]
    parts = [[np.asarray(c[i].values) for i in range(len(c))] for c in lists]
    rows = list(zip(found.column("lang").to_pylist(), found.column("draw").to_pylist(), *parts))
    return sorted((r for r in rows if len(r[2])), key=lambda r: (r[1], r[0], len(r[2])))


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE, size: int = 16, epochs: int = 8, rate: float = 1.0, rejected_share: float = 0.002, seed: int = 7) -> LanguageModel:
    """Fit the model on up to ``per_language`` labelled rows of each language.

    Every fifth sampled row is held back for calibration. ``rejected_share`` is the share of
    right answers that rejection may cost, as estimated from these. Rows whose id, text or language is
    null are not learned from. Without labelled rows the model knows no language and
    answers ``und`` for every text.
    """
    rows = _sample(docs, text, lang, doc_id, per_language)
    languages = sorted({r[0] for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((0, BUCKETS + 1), np.float32), np.zeros(0), 1.0, 0.0)
    label = {name: k for k, name in enumerate(languages)}
    held = [r for i, r in enumerate(rows) if i % 5 == 4]
    learned = [r for i, r in enumerate(rows) if i % 5 != 4]
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS + 1, size)).astype(np.float32)
    weights, bias = np.zeros((len(languages), size), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(learned)):
            name, _, buckets, shares = learned[i]
            own = vectors[buckets]
            mean = shares @ own
            error = _softmax(weights @ mean + bias)
            error[label[name]] -= 1
            back = error @ weights
            weights -= step * np.outer(error, mean)
            bias -= 0.1 * step * error
            # A subword's share of a long text is small; its root keeps rare subwords learning.
            vectors[buckets] = own - step * np.outer(np.sqrt(shares), back)
    seen = np.zeros(BUCKETS + 1, bool)
    for r in learned:
        seen[r[2]] = True
    scores = np.where(seen, weights @ vectors.T, 0).astype(np.float32)

    logits = np.array([scores[:, r[2]] @ r[3] + bias for r in held or learned])
    truth = np.array([label[r[0]] for r in held or learned])
    # The answers expected are smoothed by one wrong one, so that a faultless sample does not make every score 1.
    wanted = np.full(logits.shape, 1 / (len(truth) + 2) / max(1, len(languages) - 1))
    wanted[np.arange(len(truth)), truth] = 1 - 1 / (len(truth) + 2)
    loss = lambda t: -(wanted * np.log(np.maximum(_softmax(logits / t), 1e-30))).sum(axis=1).mean()
    temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    chances = _softmax(logits / temperature)
    right = chances.max(axis=1)[chances.argmax(axis=1) == truth]
    return LanguageModel(languages, scores, bias, temperature, _threshold(right, rejected_share))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` from each whole text.

    A null text, or one without letters, gets ``und``, score 0 and is rejected. Any other
    text gets a learned language; it is rejected if its score is below the model's
    threshold. Rows are independent, and columns of the three names are replaced.
    """

    def make():
        def derive(texts: list[str]) -> list[pa.Array]:
            names, score, rejected = predict(model, texts)
            return [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())]

        return derive

    return add_from_text(docs, text, "lang_pred string, score double, rejected boolean", make, keep)
