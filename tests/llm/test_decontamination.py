"""Benchmark overlap against a word-by-word search."""

import re
import random

import pytest

from fareflow.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        whole = words(item)
        n = min(10, len(whole))
        for window in {tuple(whole[i : i + n]) for i in range(len(whole) - n + 1)} if n else ():
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) == window:
                    hit.update(range(i, i + n))
                    names.add(name)
    return len(own), len(hit), sorted(names)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["Ab", "c", "Émile", "x1", "zu", "der", "q", "naïve", "日本", "É"]
    say = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "\n", "--"]) for _ in range(n))
    items = [(str(i), say(n)) for i, n in enumerate([40, 25, 12, 10, 9, 6, 3, 0])]
    items += [("copy", items[0][1]), ("none", "?!")]
    texts = [None, "", "...", "c", items[3][1], items[4][1].upper(), items[3][1] + " " + items[3][1]]
    for _ in range(60):
        cut = rng.choice(items[:4])[1].split()
        at = rng.randrange(len(cut))
        texts.append(f"{say(rng.randrange(40))} {' '.join(cut[at : at + rng.randrange(8, 30)])} {say(rng.randrange(20))}")
    return texts, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_hits_equal_a_search_for_every_window(spark, rows, block_bytes):
    texts, items = rows
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = d.with_benchmark_hits(docs, benchmark, "hits", block_bytes=block_bytes)
    got = {r["doc_id"]: r for r in found.select("doc_id", "hits", d.hit_words(found["hits"]).alias("n")).collect()}
    for i, text in enumerate(texts):
        assert (got[i]["hits"]["n_words"], got[i]["n"], got[i]["hits"]["items"]) == expected(text, items)


def test_stage_drops_only_documents_with_a_passage(spark, tmp_root):
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, passage), (None, None)], "item_id long, text string").write.parquet(f"{tmp_root}/benchmark.parquet")
    docs = spark.createDataFrame(
        [(1, "a " + passage, "x"), (2, passage[:20], None), (None, None, "x"), (3, "", "x"), (3, "", "x")],
        "doc_id long, text string, hits string",
    )
    left = d.keep_uncontaminated(spark, docs, tmp_root)
    assert left.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == ["2", "3", "3", "None"]
    assert d.keep_uncontaminated(spark, docs.limit(0), tmp_root).count() == 0
