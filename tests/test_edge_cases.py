"""Small built cases of text, signal and training functions."""

import math

import pytest
from pyspark.sql import functions as F

from fieldwork.functions import signals, text
from fieldwork.operators.text import labelled_reviews, vocab_first_seen


def test_constant_channel_has_no_deviation(spark):
    values = [9.81] * 151
    row = spark.createDataFrame([(values,)], "v array<double>").select(*signals.channel_summary("v", 0)).first()
    assert row[0] == pytest.approx(9.81)
    assert list(row)[1:] == [0, 0, 0, 0]


def test_labels_do_not_depend_on_the_classes_present(spark):
    schema = "review_id long, file_path string, split string, class_name string, text string"
    rows = spark.createDataFrame([(1, "a", "train", "pos", "x"), (2, "b", "train", "unsup", "x")], schema)
    assert [(r.review_id, r.label) for r in labelled_reviews(rows).collect()] == [(1, 1)]


def test_standardised_text_and_tokens(spark):
    row = spark.createDataFrame([("I write, erase, REWRITE!",)], "t string").select(text.standardize("t"), text.tokenize("t")).first()
    assert row[0] == "i write erase rewrite"
    assert list(row[1]) == ["i", "write", "erase", "rewrite"]


def test_vocabulary_in_order_of_first_sight(spark):
    docs = spark.createDataFrame([(2, "Erase again, and then"), (1, "I write, erase")], "review_id long, text string")
    found = vocab_first_seen(docs)
    order = next(c for c, t in found.dtypes if t in ("int", "bigint"))
    tokens = [r.token for r in found.orderBy(F.col(order)).collect()]
    assert [t for t in tokens if t and t != "[UNK]"] == ["i", "write", "erase", "again", "and", "then"]
