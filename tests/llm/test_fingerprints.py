"""Fingerprints: entropy against its definition, and how they follow equal, edited and unrelated texts."""

import random
from collections import Counter
from hashlib import sha256
from math import log2

import numpy as np
import pyarrow as pa

from fareflow.llm import fingerprints as fp


def say(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 8))) for _ in range(n))


def test_entropy_of_each_window():
    rng = random.Random(1)
    data = (say(rng, 30) + "a" * 80 + say(rng, 10)).encode()
    found = fp.entropy_steps(np.frombuffer(data, np.uint8))
    for i in range(len(data) - 63):
        shares = [n / 64 for n in Counter(data[i : i + 64]).values()]
        assert abs(found[i] - 1000 * -sum(p * log2(p) for p in shares) / 6) <= 1.01


def test_fingerprints_do_not_depend_on_neighbours():
    rng = random.Random(2)
    texts = [say(rng, n) for n in (3, 9, 14, 40, 400, 3000)] + ["", None]
    ranks = np.arange(fp.ENTROPY_STEPS + 1, dtype=np.uint64)
    together, first = fp.fingerprints(pa.array(texts), ranks)
    for i, text in enumerate(texts):
        alone, _ = fp.fingerprints(pa.array([text], pa.string()), ranks)
        assert np.array_equal(alone, together[first[i] : first[i + 1]])


def test_each_document_meets_its_edited_text_and_the_next_one(spark):
    rng = random.Random(3)
    texts = {i * 7: say(rng, rng.randrange(100, 900)) for i in range(40)}
    texts |= {280: texts[273], 281: "", 282: None, 283: "é" * 9}
    rows = list(texts.items()) + [(None, texts[0]), (None, None)]
    found = fp.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()
    assert len(found) == len(rows)
    got = {r["doc_id"]: r for r in found if r["doc_id"] is not None}
    keys = sorted(texts)
    for key, after in zip(keys, keys[1:] + keys[:1]):
        own, following = texts[key] or "", texts[after] or ""
        k = len(own) // 4
        assert got[key]["n_chars"] == len(own)
        assert got[key]["edited_sha256"] == sha256((own[: len(own) - k] + following[:k]).encode()).hexdigest()
        if len(own) > 300:
            assert got[key]["near_edited"] > 0.4
            assert got[key]["near_next"] == (1.0 if own == following else got[key]["near_next"])
            assert own == following or got[key]["near_next"] < 0.2
    assert got[273]["fingerprint"] == got[280]["fingerprint"]
    assert {r["fingerprint"] for r in found if r["doc_id"] is None} == {got[0]["fingerprint"], ""}


def test_tables_of_one_row_and_none(spark):
    docs = spark.createDataFrame([(5, "ab cd ef gh")], "doc_id long, text string")
    (row,) = fp.fingerprint_documents(docs, 4).collect()
    assert row["near_next"] == 1.0 and row["edited_sha256"] == sha256(b"ab cd ef ab").hexdigest()
    assert fp.fingerprint_documents(docs.limit(0), 4).count() == 0
