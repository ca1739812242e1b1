"""Repeated passages against a dictionary of all windows, and suffix arrays against plain sorting."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from fareflow.llm import repeated_passages as rp


@pytest.mark.parametrize("alphabet, n", [("ab", 300), ("abc\n", 1000), ("a", 200), ("étaoin ", 2000), ("a", 1), ("a", 0)])
def test_suffix_array_equals_plain_sorting(alphabet, n):
    data = "".join(random.Random(n).choices(alphabet, k=n)).encode()
    for asked in (np.ones(len(data), dtype=bool), np.random.default_rng(n).random(len(data)) < 0.3):
        found = rp.suffix_array(np.frombuffer(data, np.uint8), asked, depth=10_000)
        assert found.tolist() == sorted(np.flatnonzero(asked), key=lambda i: data[i:])


def expected(texts):
    texts = [(t or "").encode() for t in texts]
    n = rp.LENGTH
    windows = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    out = []
    for t in texts:
        covered = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - n + 1):
            if windows[t[i : i + n]] > 1:
                covered[i : i + n] = True
        kept = bytes(b for b, gone in zip(t, covered) if not gone)
        runs = int((covered[1:] > covered[:-1]).sum() + covered[0])
        out.append((len(t), int(covered.sum()), runs, sha256(kept).hexdigest(), kept.decode(errors="ignore")))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    say = lambda n: "".join(rng.choices("etaoin shrdlué\n", k=n))
    passages = [say(n) for n in (380, 399, 400, 401, 450, 900)]
    out = [None, "", say(100), say(395), "la " * 400, "la " * 300, "x" * 1200, passages[2]]
    for _ in range(40):
        parts = [say(rng.randrange(200))]
        for _ in range(rng.randrange(4)):
            own = rng.choice(passages)
            if rng.random() < 0.3:
                at = rng.randrange(len(own))
                own = own[:at] + "#" + own[at + 1 :]
            parts += [own, say(rng.randrange(120))]
        out.append("".join(parts))
    return out + [out[-1], out[12]]


@pytest.mark.parametrize("together", [rp.TOGETHER, 3])
def test_removal_equals_a_search_for_every_window(spark, texts, together):
    docs = spark.createDataFrame([(str(hash(t)), t, i) for i, t in enumerate(texts)], "id string, text string, i long").repartition(4)
    spans = rp.repeated_spans(docs.select("id", "text"), together)
    rows = docs.join(spans, "id", "left").select("i", rp.without_spans(docs["text"], spans["spans"]).alias("f")).orderBy("i").collect()
    assert [tuple(r["f"]) for r in rows] == expected(texts)


def test_tables(spark, tmp_root, texts):
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[7]), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_root}/a/documents.parquet")
    found = rp.remove_repeated_passages(spark, f"{tmp_root}/a").collect()
    assert sorted(tuple(r)[1:] for r in found) == sorted(expected([t for _, t in rows]))
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_root}/b/documents.parquet")
    assert rp.remove_repeated_passages(spark, f"{tmp_root}/b").count() == 0


def test_texts_longer_than_a_chunk(spark):
    rng = random.Random(9)
    say = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    own, shared = say(700_000), say(1000)
    docs = spark.createDataFrame([("a", own[:600_000] + shared + own[600_000:]), ("b", "-" + shared + "-")], "id string, text string")
    found = {r["id"]: r["spans"] for r in rp.repeated_spans(docs).collect()}
    covered = {k: (min(s["start"] for s in v), max(s["end"] for s in v)) for k, v in found.items()}
    assert covered == {"a": (600_000, 601_000), "b": (1, 1001)}
