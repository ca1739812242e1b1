"""The quality classifier: held-out accuracy on invented good and bad texts, and its statistics."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fareflow.llm import quality as q


def say(rng, good):
    words = ["".join(rng.choices("etaoinsh", k=rng.randrange(2, 8))) for _ in range(rng.randrange(5, 80))]
    if good:
        return " ".join(words) + "."
    return rng.choice([" ".join(words).upper() + "!!", " ".join(words[:2] * 20), "$$ ".join(words)])


def test_statistics_of_known_texts():
    texts = pa.array(["Ab ab, 12\nab", "", None, "!!"])
    rows = {name: column for name, column in zip(q.STATISTICS, q.text_statistics(texts).T)}
    assert rows["upper"].tolist() == [1 / 12, 0, 0, 0] and rows["digit"][0] == 2 / 12 and rows["shout"][3] == 1
    assert rows["distinct_words"][0] == 2 / 4 and rows["commonest_word"][0] == 3 / 4
    assert np.allclose(rows["words"], np.log1p([4, 0, 0, 0])) and rows["word_length"][0] == 2
    assert not q.text_statistics(pa.array([""])).any()


def test_unseen_documents_get_their_label(spark, tmp_root):
    rng = random.Random(1)
    rows = [(i, say(rng, i % 3 > 0)) for i in range(1500)] + [(9000, ""), (9001, None)]
    labels = [(i, int(i % 3 > 0)) for i in range(1500) if i % 2] + [(9001, None), (77777, 1)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_root}/labels.parquet")
    found = q.score_quality(spark, tmp_root).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found)
    held_out = [r for r in found if r["held_out"] and r["doc_id"] < 1500]
    assert len(held_out) > 300
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 > 0) for r in held_out]) > 0.97


@pytest.mark.parametrize("y, expected", [([], 0.5), ([1, 1, 1], 0.875), ([0], 0.25)])
def test_labels_of_one_kind_give_a_constant(y, expected):
    trees = q.fit_trees(np.ones((len(y), 3)), np.array(y, dtype=float))
    assert np.allclose(q.probabilities(trees, np.random.rand(5, 3)), expected, atol=0.13)


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = q.fit_trees(x[:3000], y[:3000])
    assert ((q.probabilities(trees, x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
