"""Review-text jobs: corpus selection, standardisation, vocabularies and features.

Every job reads the ``reviews`` table of ``tables_dir``. Training vocabularies
come from labelled training text only, so held-out rows never shape them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldwork.functions.text import standardize
from fieldwork.operators import text as T
from fieldwork.operators.splits import holdout_per_class as _holdout
from fieldwork.session import checkpointed, run_folder, table

VOCAB_SLOTS = 20000


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "reviews")


def exclude_unlabelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews (neg = 0, pos = 1); the unlabelled class is dropped before numbering."""
    return T.labelled_reviews(_reviews(spark, tables_dir))


def training_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of labelled training reviews, the only input of vocabularies and IDF."""
    return T.training_text(_reviews(spark, tables_dir))


def standardize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's text standardised in both dialects."""
    docs = T.corpus(_reviews(spark, tables_dir))
    return docs.select(
        "review_id",
        standardize("text", "unicode").alias("std_unicode"),
        standardize("text", "ascii").alias("std_ascii"),
    )


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered Unicode-dialect tokens of every review."""
    return T.token_rows(T.corpus(_reviews(spark, tables_dir)), "unicode")


def review_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigrams then bigrams of every review, ASCII dialect."""
    return T.token_rows(T.corpus(_reviews(spark, tables_dir)), "ascii", n=2).withColumnRenamed("token", "gram")


def vocab_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncapped vocabulary numbered by first appearance over the whole corpus."""
    return T.vocab_first_seen(T.corpus(_reviews(spark, tables_dir)), "unicode")


def vocab_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20,000-slot bag-of-words vocabulary of training text."""
    return T.vocab_by_frequency(T.training_text(_reviews(spark, tables_dir)), VOCAB_SLOTS, "bag")


def _idf(reviews: DataFrame) -> DataFrame:
    train = T.training_text(reviews)
    return T.idf_weights(train, T.vocab_by_frequency(train, VOCAB_SLOTS, "bag"))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequencies of the capped training vocabulary."""
    return _idf(_reviews(spark, tables_dir))


def _int_vocab(reviews: DataFrame) -> DataFrame:
    return T.vocab_by_frequency(T.training_text(reviews), VOCAB_SLOTS, "int")


def encode_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review as its list of integer token ids (unknown = 1)."""
    reviews = _reviews(spark, tables_dir)
    return T.encode(T.corpus(reviews), _int_vocab(reviews))


def decode_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded reviews turned back into space-joined tokens."""
    reviews = _reviews(spark, tables_dir)
    vocab = _int_vocab(reviews)
    return T.decode(T.encode(T.corpus(reviews), vocab), vocab)


def multi_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram multi-hot slots of every review."""
    reviews = _reviews(spark, tables_dir)
    vocab = T.vocab_by_frequency(T.training_text(reviews), VOCAB_SLOTS, "bag")
    return T.multi_hot(T.corpus(reviews), vocab)


def bigram_multi_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-hot slots over a capped vocabulary of unigrams and bigrams."""
    reviews = _reviews(spark, tables_dir)
    vocab = T.vocab_by_frequency(T.training_text(reviews), VOCAB_SLOTS, "bag", n=2)
    return T.multi_hot(T.corpus(reviews), vocab, n=2)


def tf_idf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term count times IDF per review and slot."""
    reviews = _reviews(spark, tables_dir)
    return T.tf_idf(T.corpus(reviews), _idf(reviews))


def top_tfidf_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest TF-IDF terms of each review."""
    reviews = _reviews(spark, tables_dir)
    idf = _idf(reviews)
    return T.top_terms(T.tf_idf(T.corpus(reviews), idf), idf, 5)


def holdout_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 20% per-class validation split of labelled training reviews."""
    reviews = _reviews(spark, tables_dir)
    train = T.distinct_reviews(
        reviews.where((F.col("split") == "train") & F.col("class_name").isin(*T.LABELLED_CLASSES))
    )
    return _holdout(train, "class_name", "review_id", 0.2, 1337).select("review_id", "class_name", "part")


def clean_review_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which labelled reviews repeat another's wording; the others are written as the clean corpus."""
    reviews = _reviews(spark, tables_dir)
    found = checkpointed(T.repeated_wording(reviews))
    kept = T.labelled_reviews(reviews).join(found.where("status = 'keep'"), "review_id", "left_semi")
    kept.write.parquet(f"{run_folder(spark, 'clean_reviews')}/reviews")
    return found


def class_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 words of training reviews that most distinguish positive ones, and the 50 for negative ones."""
    labelled = T.labelled_reviews(_reviews(spark, tables_dir))
    return T.class_words(labelled.where("split = 'train' AND text IS NOT NULL"))
