"""Text jobs against their plain-SQL statements at scale 0.01."""

import pytest

from fieldwork.plans import reference_sql
from fieldwork.plans import reviews as R
from tests.oracle import assert_same_rows, duck

CASES = [
    ("exclude_unlabelled_reviews", ["review_id"]),
    ("training_text", ["review_id"]),
    ("review_ngrams", ["review_id", "position"]),
    ("vocab_by_frequency", ["token"]),
    ("idf_weights", ["token_id"]),
    ("encode_reviews", ["review_id"]),
    ("decode_reviews", ["review_id"]),
    ("multi_hot_features", ["review_id", "token_id"]),
    ("bigram_multi_hot_features", ["review_id", "token_id"]),
    ("tf_idf_features", ["review_id", "token_id"]),
    ("top_tfidf_terms", ["review_id", "rank"]),
    ("holdout_per_class", ["review_id"]),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, con, name, keys):
    df = getattr(R, name)(spark, sf001)
    assert_same_rows(df, con, reference_sql(name), keys=keys)
