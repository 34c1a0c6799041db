"""The choice of a text configuration against models fitted one by one, and what counts as seen mail."""

import os
import random
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from mailsift.operators import features as feat
from mailsift.plans import text_configuration as conf
from mailsift.session import checkpoint_root
from test_review import bayes_margin, dense


@pytest.fixture
def path():
    return os.path.join(tempfile.mkdtemp(prefix="mailsift-configuration-"), "settings")


def test_errors_equal_models_fitted_one_by_one(spark, path):
    rng = random.Random(8)
    # made-up mail whose words only lean towards a label; one message is empty
    spam, ham = "winning wins prizes the free a cash".split(), "meeting meets the a lunch noted winning".split()
    rows = [(i, i % 5, i % 2, " ".join(rng.choice(spam if (rng.random() < 0.6) == (i % 2 == 1) else ham) for _ in range(6))) for i in range(60)]
    mail = spark.createDataFrame([*rows, (60, 0, 1, "")], "msg_id long, fold int, label int, message string")
    got = conf.compared(mail, ["the", "a"], path, (7, 50)).collect()
    assert len(got) == 8 and all(r["n"] == 61 for r in got)
    for r in (got[0], got[3], got[6]):
        settings = feat.feature_settings(r["d"], stop_words=["the", "a"] if r["drop_stop_words"] else None, stemmer="snowball" if r["stemmed"] else None)
        vectors = feat.features_by(settings, mail, key_cols=("msg_id", "fold", "label")).collect()
        x, folds, labels = dense(vectors, r["d"]), *(np.array([v[c] for v in vectors]) for c in ("fold", "label"))
        predicted = [bayes_margin(x[folds != f], labels[folds != f], at) > 0 for f, at in zip(folds, x)]
        assert r["errors"] == (np.array(predicted) != (labels == 1)).sum()
    [best] = [r for r in got if r["chosen"]]
    assert best == min(got, key=lambda r: r["errors"])
    saved = conf.saved_configuration(spark, path)
    assert (saved["buckets"], bool(saved["stop_words"]), bool(saved["stemmer"])) == best[:3]


@pytest.mark.parametrize("rows, n, errors", [
    ([], 0, 0), ([(0, 0, 1, "free cash")], 0, 0), ([(0, 0, 1, "free cash"), (1, 1, 0, "lunch")], 2, 2)])
def test_folds_without_both_labels(spark, path, rows, n, errors):
    got = conf.compared(spark.createDataFrame(rows, "msg_id long, fold int, label int, message string"), ["the"], path, (7,)).collect()
    assert [(r["n"], r["errors"], r["chosen"]) for r in got] == [(n, errors, i == 0) for i in range(4)]


def test_messages_are_stored_once_for_all_configurations(spark, path):
    rng = random.Random(10)
    # made-up mail of few words, so that most stored rows are those of messages
    words = [f"word{i}" for i in range(60)]
    mail = spark.createDataFrame([(i, i % 5, i % 2, " ".join(rng.choices(words, k=9))) for i in range(6000)], "msg_id long, fold int, label int, message string")
    root = checkpoint_root(spark).removeprefix("file:")

    def stored():
        return sum(pq.read_metadata(os.path.join(d, f)).num_rows for d, _, files in os.walk(root) for f in files if f.endswith(".parquet"))

    before = stored()
    assert conf.compared(mail, ["word1"], path, (7, 50, 1000)).where("n = 6000").count() == 12
    assert stored() - before < 4 * 6000
