"""Every job over documents on tables with missing values, repeated rows, a very long text and columns of its own names."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from fareflow.llm import (
    decontamination,
    domain_scores,
    fingerprints,
    language,
    near_duplicates,
    quality,
    repeated_passages,
    segmentation,
    surrogates,
    token_files,
)

JOBS = {
    "fingerprints": fingerprints.document_fingerprints,
    "passages": repeated_passages.remove_repeated_passages,
    "quality": quality.score_quality,
    "domain": domain_scores.score_against_good_documents,
    "language": language.predict_languages,
    "token_files": token_files.tokenize_documents,
    "near_duplicates": near_duplicates.near_duplicate_classes,
    "surrogates": surrogates.replace_personal_data,
    "segmentation": segmentation.segment_documents,
    "decontamination": decontamination.benchmark_overlap,
}
LONG, COPY, QUOTED = 50, 51, 52


def say(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 8))) for _ in range(n))


def write(spark, folder, docs, rows):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] % 3 > 0), 0) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("a", rows[QUOTED][1][-200:]), ("b", None), (None, "")] if rows else []
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [say(rng, rng.randrange(1, 90)) for _ in range(LONG)]
    long = say(rng, 130_000)
    assert len(long) > 600_000
    texts += [long, long.replace(" e", " i", 5), long[:300_000] + say(rng, 60), "", None, " \n", "é" * 9]
    named = [(i, text, "en" if i % 2 else None, "s", "mine", i, None) for i, text in enumerate(texts)]
    return named + [named[3], named[3], (None, None, None, None, None, None, None), (None, texts[4], "en", None, "", 0, 1)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    columns = "doc_id long, text string, lang string, source string, id string, label long, n int"
    return write(spark, str(tmp_path_factory.mktemp("odd")), spark.createDataFrame(rows, columns).repartition(3), rows)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    return write(spark, str(tmp_path_factory.mktemp("none")), docs, [])


@pytest.mark.parametrize("name", JOBS)
def test_every_document_has_its_row(spark, rows, folder, name):
    found = JOBS[name](spark, folder).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    by_id = {r["doc_id"]: r for r in found}
    if name == "near_duplicates":
        assert by_id[COPY]["class_id"] == by_id[LONG]["class_id"] == LONG and by_id[QUOTED]["class_id"] == QUOTED
    if name == "decontamination":
        assert [i for i, r in by_id.items() if r["contaminated"]] == [QUOTED]
    if name == "fingerprints":
        assert by_id[LONG]["n_chars"] == len(rows[LONG][1]) and by_id[LONG]["near_next"] > 0.9


@pytest.mark.parametrize("name", JOBS)
def test_an_empty_table_gives_no_rows(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []


def test_the_pipeline_takes_both(spark, rows, folder, empty):
    found = corpus_pipeline.run(spark, folder).collect()
    kept = [r["doc_id"] for r in found]
    assert all(r["lossless"] for r in found) and LONG in kept and COPY not in kept and QUOTED not in kept
    assert max(Counter(i for i in kept if i is not None).values()) == 1
    assert corpus_pipeline.run(spark, empty).count() == 0
