"""Surrogates keep form, distinctness and coreference. All personal data here is made up for the test."""

import re

import pytest

from fareflow.llm import surrogates as s

KEY = b"a test key"

# (kind, value, the form that its surrogate must have)
VALUES = [
    ("email", "ann.lee-7@mail.example.com", r"[a-z]{3}\.[a-z]{3}-\d@[a-z]{4}\.[a-z]{7}\.com"),
    ("email", "jürgen.50@post.example.de", r"[a-zà-ÿœß]{6}\.\d\d@[a-z]{4}\.[a-z]{7}\.de"),
    ("phone", "+1 (499) 555-6503", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("phone", "212-555-0147", r"\d{3}-\d{3}-\d{4}"),
    ("phone", "01 23 45 67 89", r"0\d \d\d \d\d \d\d \d\d"),
    ("phone", "030 1234567", r"0\d\d \d{7}"),
    ("phone", "(030) 1234567", r"\(0\d\d\) \d{7}"),
    ("address", "227.5.221.1", r"\d+\.\d+\.\d+\.\d+"),
    ("account", "4381893557741609", r"4\d{15}"),
    ("account", "4111 1111 1111 1111", r"4\d{3} \d{4} \d{4} \d{4}"),
    ("token", "1eb9c654e721b4f812088970e66a6345cee33dd6", r"[0-9a-f]{40}"),
    ("name", "Frau Müller", r"Frau [A-ZÀ-Ý][a-zà-ÿœß]{5}"),
    ("name", "Anna Becker", rf"(?:{'|'.join(s.FIRST_NAMES[0])}) [A-Z][a-z]{{5}}"),
    ("name", "Susan Miller", rf"(?:{'|'.join(s.FIRST_NAMES[0])}) [A-Z][a-z]{{5}}"),
    ("name", "Анна Петрова", rf"(?:{'|'.join(s.FIRST_NAMES[2])}) [А-Я][а-я]{{6}}"),
]


@pytest.mark.parametrize("kind, value, form", VALUES)
def test_a_surrogate_has_the_form_of_its_value(kind, value, form):
    text, kinds = s.replaced(f"see {value}, or {value}.", KEY)
    new = re.fullmatch(r"see (.*), or (.*)\.", text)
    assert kinds == [kind, kind] and new[1] == new[2] != value
    assert re.fullmatch(form, new[1])
    assert s.replaced(f"see {value}", b"another key")[0] != f"see {new[1]}"


def test_a_part_of_a_name_follows_the_whole_name():
    text, kinds = s.replaced("Becker called. Anna Becker and Frau Vogt met; Anna left, then Vogt. Beckers stay.", KEY)
    found = re.fullmatch(r"(\w+) called\. (\w+) (\w+) and Frau (\w+) met; (\w+) left, then (\w+)\. Beckers stay\.", text)
    assert found[1] == found[3] != "Becker" and found[2] == found[5] and found[4] == found[6] != "Vogt"
    assert kinds == ["name"] * 5
    assert s.replaced("The end. Peter The Great saw the sea.", KEY)[0].startswith("The end. ")
    assert s.replaced("call +1 (499) 555-6503 2 pm", KEY)[0].endswith(" 2 pm")


def test_a_valid_card_number_stays_valid():
    assert s._luhn("4111111111111111") == 0
    for i in range(50):
        body = f"4{i:014d}"
        card = next(body + d for d in "0123456789" if s._luhn(body + d) == 0)
        assert s._luhn(s.replaced(card, KEY)[0]) == 0


@pytest.mark.parametrize("size", [1, 2, 3, 10, 26, 97, 1000])
def test_a_permutation_reaches_every_number_once(size):
    assert sorted(s.permuted(i, size, KEY, "x") for i in range(size)) == list(range(size))


def test_values_stay_distinct_and_writings_of_one_value_together():
    values = [f"u{i}@example.com" for i in range(10)] + [f"+1 (499) 555-{i:04d}" for i in range(500)]
    assert len({s.replaced(v, KEY)[0] for v in values}) == len(values)
    a, b = (re.sub(r"\D", "", s.replaced(v, KEY)[0]) for v in ("+1 (499) 555-6503", "+1 499 555 6503"))
    assert a == b
    assert s.replaced("ANN@EXAMPLE.COM", KEY)[0].lower() == s.replaced("ann@example.com", KEY)[0]


def test_other_text_stays(spark):
    clean = "Version 2.10.3, 1,000 items in 2024; a@b, x.y.z 12-34 tel. 555\nÉmile et Anna, Peter."
    long = "w" * 100_000 + " me@example.com " + "1" * 50_000
    texts = [None, "", clean, long, clean]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = [r["text"] for r in s.with_private_text_replaced(spark, docs, "").orderBy("doc_id").collect()]
    assert found[:3] == texts[:3] and found[4] == clean
    assert found[3][:100_000] == long[:100_000] and found[3][-50_000:] == long[-50_000:] and "me@example" not in found[3]
    assert s.with_private_text_replaced(spark, docs.limit(0), "").columns == docs.columns


def test_a_surname_beside_an_email_address_is_replaced():
    text, _ = s.replaced("Anna Becker wrote. Becker left. Mail: anna.becker@example.com", KEY)
    assert "Becker" not in text and "becker" not in text
    found = re.fullmatch(r"(\w+) (\w+) wrote\. (\w+) left\. Mail: .*", text)
    assert found[2] == found[3]


@pytest.mark.parametrize("text", [
    "Tariq Haddad called; write to tariq.haddad@example.com.", "Dear Tariq Haddad, thank you.", "Best regards,\nTariq Haddad",
    "My name is Tariq Haddad.", "Author: Tariq Haddad", "je m'appelle Tariq Haddad",
])
def test_names_with_unlisted_first_names_are_found(text):
    new, kinds = s.replaced(text, KEY)
    assert "Tariq" not in new and "Haddad" not in new and "name" in kinds
    assert re.search(s._HINT, text)


def test_one_phone_number_has_one_surrogate_in_all_spellings():
    for spellings in (["+44 20 7946 0958", "+442079460958", "+44 (20) 7946-0958"], ["+1 499 555 6503", "+1 (499) 555-6503", "+14995556503"], ["+420 601 234 567", "+420601234567"]):
        new = {re.sub(r"\D", "", s.replaced(x, KEY)[0]) for x in spellings}
        code = spellings[0].split()[0].strip("+")
        assert len(new) == 1 and new.pop().startswith(code)


def test_the_key_is_random_unless_set(spark, tmp_root):
    docs = [(1, "me@example.com"), (1, "me@example.com"), (None, None), (2, "fine")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_root}/documents.parquet")
    read = lambda: sorted(str(r["text"]) for r in s.replace_personal_data(spark, tmp_root).collect())
    first, second = read(), read()
    assert first != second and "fine" in first and "None" in first and len(set(first)) == 3
    spark.conf.set(s.KEY_SETTING, "a secret for this test")
    assert read() == read() != first
    spark.conf.unset(s.KEY_SETTING)
