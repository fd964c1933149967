"""Signal and score jobs against their plain-SQL statements at scale 0.01."""

import pytest

from fieldwork.plans import reference_sql
from fieldwork.plans import scores as SC
from fieldwork.plans import signals as SG
from tests.oracle import assert_same_rows, duck

CASES = [
    (SG, "attach_window_labels", ["sample_id"]),
    (SG, "shift_labels", ["sample_id"]),
    (SG, "to_sequence", ["sample_id"]),
    (SG, "standardize_channels", ["sample_id"]),
    (SG, "class_weights", ["label"]),
    (SG, "stratified_split", ["sample_id"]),
    (SG, "sequence_features", ["sample_id"]),
    (SG, "profile_signals", ["label"]),
    (SG, "argmax_class", ["sample_id", "model_tag"]),
    (SG, "window_accuracy", ["model_tag"]),
    (SG, "multiclass_log_loss", ["model_tag"]),
    (SG, "confusion_matrix", ["model_tag", "label", "pred_label"]),
    (SG, "classification_report", ["model_tag", "label"]),
    (SC, "review_accuracy", ["model_tag"]),
    (SC, "binary_log_loss", ["model_tag"]),
    (SC, "format_metrics", ["model_tag"]),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("module,name,keys", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, con, module, name, keys):
    df = getattr(module, name)(spark, sf001)
    assert_same_rows(df, con, reference_sql(name), keys=keys)
