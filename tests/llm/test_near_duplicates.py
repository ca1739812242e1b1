"""Near-duplicate classes against a comparison of all pairs."""

import itertools
import random

import pytest

from fareflow.llm import near_duplicates as nd
from fareflow.llm.components import components


def jaccard(a, b):
    def shingles(text):
        w = text.lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    x, y = shingles(a), shingles(b)
    return len(x & y) / len(x | y)


def classes(texts):
    label = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if texts[i] and texts[j] and jaccard(texts[i], texts[j]) >= 0.8 and label[i] != label[j]:
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
    return label


@pytest.fixture(scope="module")
def texts():
    """Groups of copies with a few words changed, one large group among them, and unrelated texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    out = [None, "", "", "one two", "One two", "three"]
    for copies, size in [(60, 120), (8, 40), (3, 300), (2, 25)] + [(1, 50)] * 20:
        base = [word() for _ in range(size)]
        for i in range(copies):
            own = list(base)
            for _ in range(rng.randrange(0, 3 + size // 60) if i else 0):
                own[rng.randrange(size)] = word()
            out.append(" ".join(own))
    return out + out[-3:]


def test_classes_equal_a_comparison_of_all_pairs(spark, tmp_root, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_root}/documents.parquet")
    rows = nd.near_duplicate_classes(spark, tmp_root).orderBy("doc_id").collect()
    expected = classes(texts)
    assert [r["class_id"] for r in rows] == expected
    assert [r["class_size"] for r in rows] == [expected.count(x) for x in expected]
    distinct = {t for t in texts if t}
    partners = {t: sum(t != other and jaccard(t, other) >= 0.8 for other in distinct) for t in distinct}
    assert [r["n_links"] for r in rows] == [partners.get(t, 0) for t in texts]


def test_stage_keeps_the_first_of_each_class(spark, texts):
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(6, texts[6], "again", 0), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, label long")
    left = nd.keep_one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    expected = [str(i) for i, label in enumerate(classes(texts)) if i == label] + ["None"]
    assert sorted(str(r["doc_id"]) for r in left.collect()) == sorted(expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.keep_one_of_each(spark, docs, "").count() == 0


def test_prefixes_are_as_long_as_the_recall_allows():
    length = nd.prefix_length(0.8, 20, 0.9999)
    missed = lambda n: (1 - 0.8**n) ** 20
    assert missed(length) <= 0.0001 < missed(length + 1)


def test_components_of_a_long_chain_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100)]
    rng = random.Random(1)
    edges = [e if rng.random() < 0.5 else e[::-1] for e in edges]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["label"] for r in found} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("block_rows", [2048, 60])
def test_all_pairs_of_a_large_group_are_compared(spark, block_rows):
    """Pages of one template that are similar by about 0.77, and among them pairs that are similar by more than 0.8."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    template = [word() for _ in range(300)]
    texts = []
    for _ in range(150):
        own = template + [word() for _ in range(44)]
        texts += [" ".join(own), " ".join(own[:-34] + [word() for _ in range(34)])]
    linked = {(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if jaccard(texts[i], texts[j]) >= 0.8}
    assert linked == {(i, i + 1) for i in range(0, len(texts), 2)}
    assert 0.76 < jaccard(texts[0], texts[2]) < 0.78
    docs = spark.createDataFrame([(b"%03d" % i, t) for i, t in enumerate(texts)], "id binary, text string")
    links, counts = nd.near_duplicate_links(docs, block_rows=block_rows)
    assert {tuple(sorted((int(r["a"]), int(r["b"])))) for r in links.collect()} == linked
    assert {int(r["id"]): r["n_links"] for r in counts.collect()} == dict.fromkeys(range(len(texts)), 1)
