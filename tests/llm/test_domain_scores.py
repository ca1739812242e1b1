"""Language-model losses against a plain dictionary model, and the order of documents of invented domains."""

import random
from collections import Counter
from math import log

import pytest

from fareflow.llm import domain_scores as ds


def say(rng, domain, n):
    """Words of one domain, most of them rare, and some that all domains share."""
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"{domain}{int(rng.paretovariate(0.7)) % 3000}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [(say(rng, "a" if i % 4 == 0 else "b", rng.randrange(1, 60)), i % 4 == 0) for i in range(300)]
    return texts + [("", True), (None, True), ("!?", False), ("the the the of the the", True), texts[0], texts[0]]


def losses(rows):
    """Both models' mean loss for each document, with the document itself left out of the counts."""
    documents = [((t or "").replace("!?", "").split(), good) for t, good in rows]
    counts = []
    for chosen in (True, False):
        one, two = Counter(), Counter()
        for words, good in documents:
            if words and (good or not chosen):
                one.update(["<s>", *words])
                two.update(zip(["<s>", *words], words))
        counts.append((one, two))
    vocabulary = len(counts[1][0]) - 1
    out = []
    for words, good in documents:
        own, own_pairs = Counter(["<s>", *words]), Counter(zip(["<s>", *words], words))
        sizes = [sum(one.values()) - one["<s>"] - len(words) * (good or not i) for i, (one, _) in zip((1, 0), counts)]
        found = []
        for (one, two), mine, factor in ((counts[0], good, 1.0), (counts[1], 1, sizes[0] / max(1, sizes[1]))):
            loss = 0.0
            for a, b in zip(["<s>", *words], words):
                pair, before, word = ((c - mine * o) * factor for c, o in ((two[a, b], own_pairs[a, b]), (one[a], own[a]), (one[b], own[b])))
                loss -= log(0.5 * min(1, pair / max(1, before)) + 0.5 * (word + 1) / (sizes[0] + vocabulary))
            found.append(loss / len(words) if words else None)
        out.append((len(words), *found))
    return out


@pytest.mark.parametrize("lot_bytes, bucket_bytes", [(1 << 24, 1 << 26), (2000, 900)])
def test_losses_equal_a_dictionary_model(spark, rows, lot_bytes, bucket_bytes):
    docs = spark.createDataFrame([(i, *r, 5) for i, r in enumerate(rows)], "doc_id long, text string, target boolean, n_tokens int")
    found = {r["doc_id"]: r for r in ds.document_losses(docs, lot_bytes, bucket_bytes).collect()}
    assert len(found) == len(rows)
    for i, (n, target, background) in enumerate(losses(rows)):
        got = found[i]
        assert got["n_tokens"] == n
        for value, name in ((target, "target_loss"), (background, "background_loss")):
            assert got[name] == (pytest.approx(value, rel=1e-9) if n else None)


def test_good_documents_without_a_label_score_like_those_with_one(spark, tmp_root):
    rng = random.Random(4)
    docs = [(i, say(rng, "b" if i % 4 == 0 else "a", 150)) for i in range(600)]
    labels = [(i, int(i % 4 != 0)) for i, _ in docs if i % 2 == 0 or i % 4 == 0] + [(None, 1)]
    spark.createDataFrame([*docs, (None, "a1 a2")], "doc_id long, text string").write.parquet(f"{tmp_root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_root}/labels.parquet")
    found = {r["doc_id"]: r["score"] for r in ds.score_against_good_documents(spark, tmp_root).collect()}
    assert len(found) == 601
    mean = lambda chosen: sum(found[i] for i in chosen) / len(chosen)
    known, unknown, bad = ([i for i in range(600) if i % 4 == k] for k in (2, 1, 0))
    assert mean(known) == pytest.approx(mean(unknown), abs=0.03)
    assert min(found[i] for i in known + unknown) > max(found[i] for i in bad)
    assert mean(unknown) > 0 > mean(bad)


def test_a_text_longer_than_a_chunk(spark):
    docs = spark.createDataFrame([(1, "one two " * 200_000, True), (2, "one two", False)], "doc_id long, text string, target boolean")
    assert {r["doc_id"]: r["n_tokens"] for r in ds.document_losses(docs).collect()} == {1: 400_000, 2: 2}


def test_an_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, target boolean")
    assert ds.document_losses(docs).collect() == []
    none = spark.createDataFrame([(1, None, True)], docs.schema)
    assert [tuple(r) for r in ds.document_losses(none).collect()] == [(1, 0, None, None)]
