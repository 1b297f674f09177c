"""The attention model's slopes, features and held-out accuracy."""

import os

import numpy as np
import pyarrow as pa

from fleetplan.llm.attention import FEATURES, AttentionModel, document_scores, fit_attention, passages
from fleetplan.llm.words import buffers


def loss(model, rows, first, labels):
    score = model._forward(rows, first)["score"]
    return -(labels * np.log(score) + (1 - labels) * np.log(1 - score)).mean()


def test_slopes_equal_small_differences():
    random = np.random.default_rng(2)
    first, labels = np.array([0, 3, 4, 9]), np.array([1.0, 0.0, 1.0])
    rows = random.normal(0, 1, (9, FEATURES))
    fitted = fit_attention(rows, first, labels, rounds=1)
    model = AttentionModel(fitted.centre, fitted.scale, {k: np.array(w, float) for k, w in fitted.weights.items()})
    slopes = model.gradient(rows, first, labels)
    for name, weight in model.weights.items():
        at = tuple(random.integers(0, n) for n in weight.shape)
        values = []
        for change in (1e-5, -2e-5):
            weight[at] += change
            values.append(loss(model, rows, first, labels))
        weight[at] += 1e-5
        assert abs((values[0] - values[1]) / 2e-5 - slopes[name][at]) < 1e-6, name


def test_a_passage_has_the_same_features_alone_and_among_others():
    texts = ["one two  two\n", None, "", "  ", " ".join(f"w{i}" for i in range(250)), "ÀÉ 12 !!"]
    rows, first = passages(*buffers(pa.array(texts)))
    assert np.diff(first).tolist() == [1, 1, 1, 1, 3, 1]
    for i, text in enumerate(texts):
        alone, _ = passages(*buffers(pa.array([text], pa.string())))
        assert (alone == rows[first[i] : first[i + 1]]).all(), text
    assert not rows[1:4].any()


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r["doc_id"]: r for r in document_scores(spark, folder).collect()}
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    tested = [r["predicted"] == labels[i] for i, r in got.items() if r["held_out"] and i in labels]
    assert len(tested) > 50 and sum(tested) >= 0.9 * len(tested)
