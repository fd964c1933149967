"""Corpus selection, vocabularies and bag-of-words features for labelled reviews.

Vocabularies are DataFrames ``(token, token_id, ...)``. A capped vocabulary holds
at most ``max_tokens`` rows, so the side of a token join that carries it is counted
and then broadcast, and the token rows keep their partitioning on ``review_id``.
An uncapped vocabulary beyond the broadcast limit is joined by a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fieldwork.functions.text import ngrams, tokenize
from fieldwork.operators.joins import sized_broadcast
from fieldwork.operators.ranking import global_rank

PAD = ""
UNKNOWN = "[UNK]"
LABELLED_CLASSES = ("neg", "pos")


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (repeated rows of a review are identical copies)."""
    return reviews.dropDuplicates(["review_id"])


def corpus(reviews: DataFrame) -> DataFrame:
    """Distinct reviews that have text (empty and blank texts included)."""
    return distinct_reviews(reviews.where(F.col("text").isNotNull()))


def exclude_classes(reviews: DataFrame, names=("unsup",)) -> DataFrame:
    """Drop unwanted classes (exact match) before labels are numbered."""
    return reviews.where(~F.col("class_name").isin(*names))


def labelled_reviews(reviews: DataFrame, excluded=("unsup",)) -> DataFrame:
    """Distinct reviews outside ``excluded`` with label 0 for neg, 1 for pos and null for other classes."""
    label = F.create_map(*[F.lit(x) for pair in zip(LABELLED_CLASSES, range(2)) for x in pair])[F.col("class_name")]
    kept = distinct_reviews(exclude_classes(reviews, excluded))
    return kept.select("review_id", "split", "class_name", label.cast("int").alias("label"), "text")


def training_text(reviews: DataFrame) -> DataFrame:
    """Labelled training-split reviews with text: the only rows that shape vocabularies."""
    train = reviews.where(
        (F.col("split") == "train")
        & F.col("class_name").isin(*LABELLED_CLASSES)
        & F.col("text").isNotNull()
    )
    return distinct_reviews(train).select("review_id", "text")


def token_rows(docs: DataFrame, dialect: str = "ascii", n: int = 1, key: str = "review_id") -> DataFrame:
    """``(key, position, token)``: one row per token (or gram when ``n > 1``) in text order."""
    if n > 1:
        docs = docs.select(key, tokenize("text", dialect).alias("_toks"))
        grams = ngrams(F.col("_toks"), n)
    else:
        grams = tokenize("text", dialect)
    return docs.select(key, F.posexplode(grams).alias("position", "token")).withColumn(
        "position", F.col("position").cast("int")
    )


def vocab_by_frequency(
    train_docs: DataFrame, max_tokens: int = 20000, mode: str = "bag", dialect: str = "ascii", n: int = 1
) -> DataFrame:
    """Capped vocabulary by total count, ties by token in descending code-point order.

    ``mode='bag'`` reserves slot 0 for ``[UNK]``; ``mode='int'`` reserves 0 for
    padding ``''`` and 1 for ``[UNK]``. Reserved slots count towards the cap.
    Counting is a map-side-combined aggregate; only the top rows (at most
    ``max_tokens``) reach the final single-partition numbering.
    """
    reserved = [UNKNOWN] if mode == "bag" else [PAD, UNKNOWN]
    if mode not in ("bag", "int"):
        raise ValueError("mode is 'bag' or 'int'")
    keep = max(max_tokens - len(reserved), 0)
    counts = token_rows(train_docs, dialect, n).groupBy("token").agg(F.count(F.lit(1)).alias("term_count"))
    top = counts.orderBy(F.desc("term_count"), F.desc("token")).limit(keep)
    numbered = top.withColumn(
        "token_id",
        (F.row_number().over(Window.orderBy(F.desc("term_count"), F.desc("token"))) - 1 + len(reserved)).cast("int"),
    )
    spark = train_docs.sparkSession
    head = spark.createDataFrame(
        [(tok, i) for i, tok in enumerate(reserved)], "token string, token_id int"
    ).withColumn("term_count", F.lit(None).cast("bigint"))
    return head.unionByName(numbered.select("token", "token_id", "term_count"))


def vocab_first_seen(docs: DataFrame, dialect: str = "unicode", key: str = "review_id") -> DataFrame:
    """Uncapped vocabulary: ``''`` = 0, ``[UNK]`` = 1, then tokens by first appearance.

    First appearance is the smallest ``(key, position)`` of a token; the ids come
    from an exact global rank, so no step runs in a single task.
    """
    firsts = (
        token_rows(docs, dialect, key=key)
        .groupBy("token")
        .agg(F.min(F.struct(key, "position")).alias("first"))
        .select("token", F.col(f"first.{key}").alias("_k"), F.col("first.position").alias("_p"))
    )
    ranked = global_rank(firsts, ["_k", "_p"], out="_r")
    spark = docs.sparkSession
    head = spark.createDataFrame([(PAD, 0), (UNKNOWN, 1)], "token string, token_id int")
    return head.unionByName(ranked.select("token", (F.col("_r") + 2).cast("int").alias("token_id")))


def idf_weights(train_docs: DataFrame, vocab: DataFrame, dialect: str = "ascii") -> DataFrame:
    """``idf = ln(1 + N / (1 + df))`` per kept token; ``[UNK]`` gets the mean idf of kept tokens.

    ``vocab`` is a bag-mode vocabulary (``[UNK]`` at slot 0). N is a scalar
    subquery over the training documents.
    """
    n_docs = train_docs.select(F.count(F.lit(1))).scalar()
    doc_freq = (
        token_rows(train_docs, dialect)
        .select("review_id", "token")
        .distinct()
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )
    kept = (
        vocab.where(F.col("token") != UNKNOWN)
        .join(doc_freq, "token", "left")
        .select("token", "token_id", "doc_count")
        .withColumn("idf", F.log(1.0 + n_docs / (1.0 + F.col("doc_count"))))
    )
    mean_idf = kept.select(F.avg("idf")).scalar()
    unknown = vocab.where(F.col("token") == UNKNOWN).select(
        "token", "token_id", F.lit(None).cast("bigint").alias("doc_count"), mean_idf.alias("idf")
    )
    return unknown.unionByName(kept)


def _vocab_side(vocab: DataFrame, *cols) -> DataFrame:
    """The vocabulary columns a token join needs, broadcast once their size is checked.

    The whole vocabulary is cached, not these columns, so several joins share one build of it.
    """
    return sized_broadcast(vocab.persist().select(*cols))


def _lookup(tokens: DataFrame, vocab: DataFrame, unknown_id: int) -> DataFrame:
    """Attach ``token_id`` to token rows; unknown tokens get ``unknown_id``."""
    ids = _vocab_side(vocab, "token", "token_id")
    return tokens.join(ids, "token", "left").withColumn(
        "token_id", F.coalesce(F.col("token_id"), F.lit(unknown_id)).cast("int")
    )


def encode(docs: DataFrame, vocab_int: DataFrame, dialect: str = "ascii", key: str = "review_id") -> DataFrame:
    """``(key, token_ids)``: the integer id of every token in order, unknown = 1, no padding.

    Documents without tokens keep an empty list.
    """
    toks = docs.select(key, F.posexplode_outer(tokenize("text", dialect)).alias("position", "token"))
    ids = _vocab_side(vocab_int, "token", "token_id")
    looked = toks.join(ids, "token", "left").withColumn(
        "token_id",
        F.when(F.col("position").isNotNull(), F.coalesce(F.col("token_id"), F.lit(1))).cast("int"),
    )
    return looked.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "token_id")))),
            lambda s: s["token_id"],
        ).alias("token_ids")
    )


def decode(encoded: DataFrame, vocab_int: DataFrame, key: str = "review_id") -> DataFrame:
    """``(key, decoded)``: ids back to space-joined tokens; 0 gives ``''``, unknown ids ``[UNK]``."""
    ids = encoded.select(key, F.posexplode_outer("token_ids").alias("position", "token_id"))
    toks = _vocab_side(vocab_int, F.col("token_id").alias("_id"), F.col("token").alias("_tok"))
    looked = ids.join(toks, ids["token_id"] == toks["_id"], "left").withColumn(
        "word",
        F.when(F.col("token_id") == 0, F.lit(PAD)).otherwise(F.coalesce(F.col("_tok"), F.lit(UNKNOWN))),
    )
    return looked.groupBy(key).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "word")))),
                lambda s: s["word"],
            ),
            " ",
        ).alias("decoded")
    )


def multi_hot(docs: DataFrame, vocab: DataFrame, dialect: str = "ascii", n: int = 1, key: str = "review_id") -> DataFrame:
    """``(key, token_id, value=1.0)``: each distinct vocabulary slot present; unknown grams share 0."""
    slots = _lookup(token_rows(docs, dialect, n, key), vocab, 0)
    return slots.select(key, "token_id").distinct().withColumn("value", F.lit(1.0))


def term_frequencies(docs: DataFrame, vocab: DataFrame, dialect: str = "ascii", key: str = "review_id") -> DataFrame:
    """``(key, token_id, tf)``: occurrences per slot, unknown tokens pooled in slot 0."""
    slots = _lookup(token_rows(docs, dialect, key=key), vocab, 0)
    return slots.groupBy(key, "token_id").agg(F.count(F.lit(1)).alias("tf"))


def tf_idf(docs: DataFrame, idf: DataFrame, dialect: str = "ascii", key: str = "review_id") -> DataFrame:
    """``(key, token_id, tf, weight)`` with weight = raw count times idf, not normalised."""
    tf = term_frequencies(docs, idf, dialect, key)
    weights = _vocab_side(idf, "token_id", "idf")
    return tf.join(weights, "token_id").select(key, "token_id", "tf", (F.col("tf") * F.col("idf")).alias("weight"))


def top_terms(weighted: DataFrame, idf: DataFrame, n: int = 5, key: str = "review_id") -> DataFrame:
    """The ``n`` highest-weighted known terms per document, ties by token ascending."""
    named = weighted.where(F.col("token_id") != 0).join(_vocab_side(idf, "token_id", "token"), "token_id")
    order = Window.partitionBy(key).orderBy(F.desc("weight"), F.asc("token"))
    return (
        named.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select(key, "rank", "token", "weight")
    )


def repeated_wording(reviews: DataFrame) -> DataFrame:
    """``(review_id, split, class_name, status, same_as)``: labelled reviews that say the same, word for word.

    Reviews have the same wording if their tokens in the ASCII dialect are equal, in order.
    Of these one is kept: a test review before any training review, so that no test text is
    also trained on, then the one with the smallest id. ``status`` is ``keep``, ``repeat``, with
    the kept review in ``same_as``, or ``empty`` for a review without tokens.
    """
    tokens = tokenize("text", "ascii")
    rows = labelled_reviews(reviews).withColumn("_tokens", tokens)
    # Tokens hold no blanks, so the joined ones tell all sequences apart.
    wording = F.when(F.size("_tokens") > 0, F.sha2(F.array_join("_tokens", " "), 256))
    rows = rows.select("review_id", "split", "class_name", wording.alias("_wording"))
    first = F.min(F.struct((F.col("split") != "test").alias("trains"), "review_id"))["review_id"]
    kept = rows.where(F.col("_wording").isNotNull()).groupBy("_wording").agg(first.alias("_kept"), F.count("*").alias("_n"))
    found = rows.join(kept.where("_n > 1").drop("_n"), "_wording", "left")
    repeats = F.col("_kept") != F.col("review_id")
    status = F.when(F.col("_wording").isNull(), "empty").when(repeats, "repeat").otherwise("keep")
    return found.select("review_id", "split", "class_name", status.alias("status"), F.when(repeats, F.col("_kept")).alias("same_as"))


def class_words(train: DataFrame, n: int = 50) -> DataFrame:
    """``(class_name, rank, word, n_pos, n_neg, strength)``: the ``n`` words that most set each class apart.

    ``train`` is ``(review_id, label, text)`` with labels 0 (neg) and 1 (pos). ``strength`` is
    the chi-squared statistic of a word's presence against the class, rounded to 9 decimals;
    ties go to the word first in code-point order. A word belongs to the class with the
    greater share of reviews that contain it.
    """
    sizes = F.struct(F.count_if(F.col("label") == 1).cast("double").alias("pos"), F.count_if(F.col("label") == 0).cast("double").alias("neg"))
    size = train.select(sizes).scalar()
    words = train.select("label", F.explode(F.array_distinct(tokenize("text", "ascii"))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg"))
    counts = counts.withColumn("_size", size)
    pos, neg, n_pos, n_neg = F.col("_size.pos"), F.col("_size.neg"), F.col("n_pos"), F.col("n_neg")
    lead = n_pos * neg - n_neg * pos
    apart = n_pos * (neg - n_neg) - n_neg * (pos - n_pos)
    strength = (pos + neg) * apart * apart / (pos * neg * (n_pos + n_neg) * (pos + neg - n_pos - n_neg))
    found = counts.where((pos > 0) & (neg > 0) & (lead != 0)).select(
        F.when(lead > 0, "pos").otherwise("neg").alias("class_name"), "word", "n_pos", "n_neg", F.round(strength, 9).alias("strength")
    )
    order = Window.partitionBy("class_name").orderBy(F.desc("strength"), "word")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return ranked.select("class_name", "rank", "word", "n_pos", "n_neg", "strength")
