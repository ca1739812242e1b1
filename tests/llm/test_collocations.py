"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from fareflow.llm import collocations as c


def expected(docs, support, top):
    """Rows of the report from counting every phrase of every document."""
    found = []
    for lang in {lang or "und" for _, lang in docs}:
        counts, n = Counter(), 0
        for text, _ in (d for d in docs if (d[1] or "und") == lang):
            low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
                words = re.findall(r"[^ \t]+", piece)
                n += len(words)
                for size in range(1, 6):
                    counts.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        inside = set()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                inside |= {q for i in range(len(p) - size + 1) if a >= frequent[q := p[i : i + size]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    vocabulary = ["Der", "der", "a", "a", "x-1", "été", "É", "new", "york", "\x00", "日本", "(z)", "ß"]
    gaps = [" ", " ", " ", "\t ", "  ", ", ", ".", "\n", "\x0c"]
    say = lambda n: "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(n))
    phrases = ["the state of new york city", "Hot dog", "a a a a a"]
    docs = [(say(rng.randrange(40)) + rng.choice(phrases) + rng.choice(gaps) + say(5), rng.choice(["en", "de", None])) for _ in range(400)]
    return docs + [(None, "en"), ("", None), ("...", "fr"), ("one two", "fr"), ("lone", "und"), docs[0], docs[0]]


@pytest.mark.parametrize("support, shards, top", [(10, 4, 2000), (25, 16, 30), (3, 1, 5)])
def test_equals_a_count_of_every_phrase(spark, docs, support, shards, top):
    rows = spark.createDataFrame([(*d, 7) for d in docs], "text string, lang string, n long").repartition(5)
    got = sorted(tuple(r) for r in c.collocations(rows, support, top, shards).collect())
    assert got and got == expected(docs, support, top)


def test_texts_longer_than_a_chunk(spark):
    long = "over and over again " * 60_000
    found = c.collocations(spark.createDataFrame([(long, "en"), ("over and", "en")], "text string, lang string"))
    assert {(r["phrase"], r["a"]) for r in found.collect()} >= {("over and over again over", 59_999), ("over and", 120_001 - 60_000)}


def test_scores_beyond_64_bits_are_exact(spark):
    wide = spark.range(1).selectExpr(
        "(1000 * cast(3000000000001 as decimal(20,0)) * cast(9000000000000007 as decimal(20,0)))"
        " div (cast(5000000000003 as decimal(20,0)) * cast(4000000000001 as decimal(20,0))) as score"
    )
    assert wide.first()["score"] == 1000 * 3000000000001 * 9000000000000007 // (5000000000003 * 4000000000001)


def test_the_job_reads_all_documents_and_takes_an_empty_table(spark, docs, tmp_root):
    many = [d for d in docs for _ in range(3)]
    rows = spark.createDataFrame([(i, *d) for i, d in enumerate(many)], "doc_id long, text string, lang string")
    rows.write.parquet(f"{tmp_root}/some/documents.parquet")
    rows.limit(0).write.parquet(f"{tmp_root}/none/documents.parquet")
    got = sorted(tuple(r) for r in c.language_collocations(spark, f"{tmp_root}/some").collect())
    assert got and got == expected(many, c.SUPPORT, c.TOP)
    assert c.language_collocations(spark, f"{tmp_root}/none").collect() == []
