"""Language identification: held-out accuracy on invented vocabularies, and rows without a language."""

import random
import zlib

import pytest

from fareflow.llm import language as g

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["shr", "ung", "ost", "ech"], "cc": ["éau", "oux", "tiè", "lle"]}


def say(lang, rng, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(1)
    rows = [(say(lang, rng, 60), lang) for lang in SYLLABLES for _ in range(40)] + [("ka to", None), (None, "aa"), ("12 !", "dd")]
    return g.fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"), dictionary_bytes=8000)


def predicted(spark, texts, dictionaries):
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    return [r["p"] for r in docs.select("i", g.language(docs["text"], dictionaries).alias("p")).orderBy("i").collect()]


def test_unseen_texts_get_their_language(spark, dictionaries):
    assert sorted(dictionaries) == ["aa", "bb", "cc"]
    rng = random.Random(2)
    asked = [(lang, say(lang, rng, n)) for lang in SYLLABLES for n in (4, 8, 50, 3000)]
    asked += [(lang, text.upper() + " 42!!") for lang, text in asked]
    found = predicted(spark, [text for _, text in asked], dictionaries)
    assert [p["lang"] for p in found] == [lang for lang, _ in asked]
    assert not any(p["rejected"] for p in found) and all(0 <= p["score"] <= 1 for p in found)


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    for p in predicted(spark, [None, "", "  ", "12 -- 3!"], dictionaries):
        assert (p["lang"], p["score"], p["rejected"]) == ("und", 0.0, True)


def test_an_equal_mixture_is_rejected(spark, dictionaries):
    (p,) = predicted(spark, ["zzzz"], dictionaries)
    assert p["rejected"]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([(None, None)], "text string, lang string")
    assert g.fit_dictionaries(empty) == {}
    assert predicted(spark, ["ka"], {})[0]["lang"] == "und"


def test_stage_keeps_columns_and_clear_documents(spark):
    rng = random.Random(3)
    rows = [(i, say(lang, rng, 30), lang, "s") for i, lang in enumerate(["aa", "bb"] * 10)] + [(None, None, None, None), (99, "7", "aa", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, rejected string")
    left = g.keep_identified(spark, docs, "")
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == set(range(20))
    assert g.keep_identified(spark, docs.limit(0), "").count() == 0


def test_all_documents_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert g.keep_identified(spark, docs, "").count() == 2


def test_held_out_documents_teach_nothing(spark, tmp_root):
    """Every label of a document that is held out is wrong here."""
    words = {"en": "the quick brown fox jumps over a lazy dog and ", "de": "der schnelle braune fuchs springt über den faulen hund und "}
    other = {"en": "de", "de": "en"}
    rows = []
    for i in range(200):
        true = "en" if i % 2 else "de"
        held = zlib.crc32(str(i).encode()) % 5 == 0
        rows.append((i, words[true] * 3 + str(i), other[true] if held else true))
    rows += [(None, "the fox", None), (900, "123", "en"), (901, None, "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_root}/documents.parquet")
    found = {r["doc_id"]: r for r in g.predict_languages(spark, tmp_root).collect()}
    assert len(found) == len(rows) and found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    for i in range(200):
        assert found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert found[i]["lang_pred"] == ("en" if i % 2 else "de")
