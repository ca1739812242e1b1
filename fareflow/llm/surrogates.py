"""Personal data replaced by keyed surrogates of the same kind.

Email addresses, phone numbers, IP addresses, card and account numbers and secret
tokens are found by their form. Names are found by a title, a common first name or
words that introduce a name, and where an email address spells them out.

A surrogate keeps the form of its value: letters stay letters of the same script and
case, digits stay digits, separators stay where they are, a valid card number stays
valid, and a first name becomes one of the same gender.

A surrogate comes from a keyed permutation of all values of its form. So the same
value gets the same surrogate in every document, in whichever case or punctuation
it is written, different values get different ones, and no table of values has to
be gathered or shared.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import read_table, text_udf

# The setting that holds the secret key. Who knows it can recompute surrogates and so
# trace them back. Without it each run draws a key of its own.
KEY_SETTING = "spark.fareflow.surrogates.key"

RESULT_TYPE = "struct<text: string, kinds: array<string>>"

ROUNDS = 6
# Longer values are replaced so many characters at a time.
BLOCK = 32

# Letters that replace each other. Vowels and consonants stay apart where a
# surrogate should be readable.
VOWELS, CONSONANTS = "aeiou", "bcdfghjklmnpqrstvwxyz"
ACCENTED = "àáâãäåèéêëìíîïòóôõöùúûüýÿæøœßçñ"
DIGITS = "0123456789"
HEX = "0123456789abcdef"
# First and last letter of other scripts' alphabets.
SCRIPTS = [("α", "ω"), ("а", "я"), ("א", "ת"), ("ا", "ي"), ("अ", "ह"), ("ぁ", "ん"), ("ァ", "ン"), ("一", "龥"), ("가", "힣")]

# Common first names by script and gender; each is replaced by another of its row.
FIRST_NAMES = [
    "Anna Maria Laura Julia Emma Sarah Sophie Claire Marie Camille Isabel Carmen Lucia Elena Emily Olivia Hannah Lena Greta Alice "
    "Susan Mary Patricia Jennifer Linda Elizabeth Barbara Jessica Karen Nancy Lisa Margaret Sandra Ashley Kimberly Donna Michelle "
    "Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Helen Catherine Katherine Rachel Janet Samantha "
    "Sabine Petra Monika Ursula Heike Katrin Birgit Ingrid Renate Claudia Andrea Nicole Martina Christine Nathalie Isabelle Sylvie "
    "Françoise Monique Valérie Chloé Léa Manon Camila Sofía Lucía María Ana Pilar Teresa Rosa Marta Cristina Beatriz".split(),
    "Peter Thomas Michael James John David Robert Paul Lucas Louis Pierre Carlos Diego Javier Miguel Hans Klaus Felix Henry Oliver "
    "William Richard Joseph Charles Christopher Daniel Matthew Anthony Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald "
    "Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander "
    "Wolfgang Jürgen Stefan Andreas Markus Matthias Uwe Dieter Werner Günter Heinz Helmut Sebastian Tobias Jan Philippe Nicolas "
    "Julien Antoine François Jacques Michel Alain Olivier José Juan Antonio Manuel Francisco Luis Jorge Pedro Pablo Fernando Rafael".split(),
    "Анна Мария Елена Ольга Татьяна Наталья Ирина Светлана".split(),
    "Иван Пётр Алексей Дмитрий Сергей Андрей Михаил Николай".split(),
]
TITLES = "Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora"
# What a name follows in letters, forms and bylines.
CUES = (
    "[Nn]ame:|[Cc]ontact:|[Aa]uthor:|[Ss]igned:|Dear|[Rr]egards,|[Ss]incerely,|[Mm]y name is|[Mm]ein Name ist|"
    "[Jj]e m'appelle|[Mm]e llamo|Liebe|Lieber|Querido|Querida|Cher|Chère"
)
# What may stand there instead of a name.
NO_NAMES = "Sir|Sirs|Madam|All|Team|Customer|Customers|Friend|Friends|Reader|Readers|Colleagues|Kollegen|Kunden|Freunde"

# Country codes of two digits; 1 and 7 stand alone, and all others have three.
TWO_DIGIT_CODES = (
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
    "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98"
).split()

_KNOWN = {name: row for row in FIRST_NAMES for name in row}
_SURNAME = r"[^\W\d_a-zа-я][^\W\d_]+"

PATTERNS = [
    ("email", re.compile(r"(?<![\w.+%-])[\w.+%-]++@[\w-]++(?:\.[\w-]++)+")),
    ("token", re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|(?:AKIA|ghp_|sk-)[0-9A-Za-z]{16,128})(?![0-9A-Za-z])")),
    ("address", re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)")),
    ("phone", re.compile(r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ .-]?\d{2,5}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"
                         r"|(?<![\d+])(?:0\d(?:([ .-])\d\d)(?:\1\d\d){3}|(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])\d{3,4} ?\d{3,4})(?![ .-]?\d)")),
    ("account", re.compile(r"(?<![\dA-Za-z])(?:\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{13,19}|\d{3}-\d{2}-\d{4}|[A-Z]{2}\d{2}[0-9A-Z]{11,30})(?![0-9A-Za-z])")),
    ("name", re.compile(rf"\b(?:(?:{TITLES})\b\.? {_SURNAME}(?: {_SURNAME})?|(?:{'|'.join(_KNOWN)}) {_SURNAME}(?:-{_SURNAME})?)\b")),
    ("name", re.compile(rf"(?:^|(?<=\W))(?:{CUES})\s+(?P<own>(?!(?:{NO_NAMES})\b){_SURNAME}(?:[ -]{_SURNAME}){{0,2}})\b")),
]
# What any of the patterns needs; texts without it are passed on as they are.
_HINT = rf"@|\d\d|[0-9a-fA-F]{{32}}|AKIA|ghp_|sk-|\d\.\d|(?:{TITLES})\b|(?:{'|'.join(_KNOWN)}) |{CUES}"


def permuted(value: int, size: int, key: bytes, form: str) -> int:
    """Where a keyed permutation of the numbers below ``size`` takes ``value``.

    A Feistel network over a square of at least ``size`` cells, repeated until it
    lands inside.
    """
    side = isqrt(size - 1) + 1
    while side > 1:
        left, right = divmod(value, side)
        for i in range(ROUNDS):
            digest = blake2b(f"{form}:{i}:{right}".encode(), key=key, digest_size=side.bit_length() // 8 + 9).digest()
            left, right = right, (left + int.from_bytes(digest)) % side
        value = left * side + right
        if value < size:
            break
    return value


@lru_cache(maxsize=4096)
def _alphabet(letter: str, split: bool) -> str:
    """The letters that may replace ``letter``; none for a separator."""
    if letter in VOWELS + CONSONANTS:
        return (VOWELS if letter in VOWELS else CONSONANTS) if split else VOWELS + CONSONANTS
    for own in (DIGITS, ACCENTED):
        if letter in own:
            return own
    for first, last in SCRIPTS:
        if first <= letter <= last:
            return "".join(map(chr, range(ord(first), ord(last) + 1)))
    return VOWELS + CONSONANTS if letter.isalpha() else ""


def same_form(text: str, key: bytes, kind: str, split: bool = False, alphabet: str = "") -> str:
    """``text`` with its letters and digits replaced, whatever its case, and all else kept.

    ``alphabet`` names the letters to use throughout, such as hexadecimal digits.
    """
    if len(text) > BLOCK:
        return "".join(
            same_form(text[i : i + BLOCK], key, f"{kind}{i}", split, alphabet) for i in range(0, len(text), BLOCK)
        )
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    sets = [alphabet if c in alphabet else "" for c in low] if alphabet else [_alphabet(c, split) for c in low]
    value, size = 0, 1
    for c, own in zip(low, sets):
        if own:
            value, size = value * len(own) + max(0, own.find(c)), size * len(own)
    value = permuted(value, size, key, f"{kind}:{','.join(str(len(s)) for s in sets if s)}")
    out = []
    for c, own in zip(reversed(text), reversed(sets)):
        if own:
            value, at = divmod(value, len(own))
            c = own[at].upper() if c.isupper() and len(own[at].upper()) == 1 else own[at]
        out.append(c)
    return "".join(reversed(out))


def _luhn(digits: str) -> int:
    """The sum of a card number's digits, every second from the right doubled, modulo 10; 0 for a valid one."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _email(text: str, key: bytes) -> str:
    name, domain = text.split("@")
    host, top = domain.rsplit(".", 1)
    return f"{same_form(name, key, 'name')}@{same_form(host, key, 'host')}.{top}"


def _token(text: str, key: bytes) -> str:
    start = next((p for p in ("AKIA", "ghp_", "sk-") if text.startswith(p)), "")
    return start + same_form(text[len(start) :], key, "token", alphabet="" if start else HEX)


def _address(text: str, key: bytes) -> str:
    value = int.from_bytes(bytes(map(int, text.split("."))))
    return ".".join(map(str, permuted(value, 1 << 32, key, "address").to_bytes(4)))


def _phone(text: str, key: bytes) -> str:
    """The country code or the leading 0 stays; the rest is replaced by its digits alone, however they are set apart."""
    size = 1 if text[1:2] in ("1", "7") else 2 if text[1:3] in TWO_DIGIT_CODES else 3
    code = text[: size + 1] if text[0] == "+" else re.match(r"\(?0|", text)[0]
    rest = text[len(code) :]
    new = iter(same_form(re.sub(r"\D", "", rest), key, "phone"))
    return code + re.sub(r"\d", lambda _: next(new), rest)


def _account(text: str, key: bytes) -> str:
    """The first character stays, as it tells the kind of card; the last keeps a valid number valid."""
    plain = re.sub(r"[ -]", "", text)
    if plain.isdigit() and len(plain) > 12:
        body = plain[0] + same_form(plain[1:-1], key, "card")
        last = next(d for d in DIGITS if _luhn(body + d) == _luhn(plain))
        plain = body + last
    elif plain.isdigit():
        plain = same_form(plain, key, "account")
    else:
        plain = plain[:2] + same_form(plain[2:], key, "account")
    new = iter(plain)
    return re.sub(r"[0-9A-Za-z]", lambda _: next(new), text)


def _name(text: str, key: bytes) -> str:
    """Titles stay; a known first name becomes another of its gender and script, any other name a readable invention."""
    out = []
    for part in text.split(" "):
        if re.fullmatch(rf"(?:{TITLES})\.?", part):
            out.append(part)
        elif row := _KNOWN.get(part):
            out.append(row[permuted(row.index(part), len(row), key, row[0])])
        else:
            out.append(same_form(part, key, "surname", split=True))
    return " ".join(out)


REPLACE: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "token": _token, "address": _address, "phone": _phone, "account": _account, "name": _name
}


def _canonical(kind: str, text: str) -> str:
    return re.sub(r"\W", "", text).lower() if kind in ("phone", "account", "token") else text.lower()


def _names_in_addresses(text: str) -> re.Pattern | None:
    """Names that the text's email addresses spell out, such as Anna Becker for anna.becker@example.com."""
    parts = [re.split(r"[._-]", m[0].split("@")[0]) for m in PATTERNS[0][1].finditer(text)]
    names = {" ".join(p.capitalize() for p in own) for own in parts if len(own) > 1 and all(len(p) > 1 and p.isalpha() for p in own)}
    return re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(names)))})\b") if names else None


def replaced(text: str, key: bytes) -> tuple[str, list[str]]:
    """``text`` with surrogates for its personal data, and the kinds replaced, in the order of ``PATTERNS``.

    Where a name was found, its first name or surname alone is replaced as well,
    by the same part of the surrogate. Within the text no two values share a surrogate: letters outside the known
    alphabets could lead to that, and the later value is then replaced once more.
    """
    kinds, pieces = [], [(text, False)]
    owners: dict[str, str] = {}
    parts: dict[str, str] = {}
    spelled = _names_in_addresses(text)
    for kind, pattern in [*PATTERNS, *([("name", spelled)] if spelled else [])]:
        done = []
        for piece, fixed in pieces:
            at = 0
            for m in () if fixed else pattern.finditer(piece):
                found = m["own"] if "own" in pattern.groupindex else m[0]
                own, new = _canonical(kind, found), REPLACE[kind](found, key)
                for _ in range(16):
                    if owners.setdefault(_canonical(kind, new), own) == own:
                        break
                    new = REPLACE[kind](new, key)
                if kind == "name":
                    parts |= {a: b for a, b in zip(found.split(" "), new.split(" ")) if a != b and a not in parts}
                done += [(piece[at : m.end() - len(found)], False), (new, True)]
                at = m.end()
                kinds.append(kind)
            done.append((piece[at:], fixed))
        pieces = done
    # What the rest of the text also writes in lower case is an ordinary word.
    rest = "\n".join(piece for piece, fixed in pieces if not fixed)
    parts = {a: b for a, b in parts.items() if not re.search(rf"\b{re.escape(a.lower())}\b", rest)}
    if parts:
        alone = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(parts, key=len, reverse=True)))})\b")
        for i, (piece, fixed) in enumerate(pieces):
            if not fixed:
                piece, n = alone.subn(lambda m: parts[m[0]], piece)
                pieces[i] = piece, fixed
                kinds += ["name"] * n
    return "".join(piece for piece, _ in pieces), kinds


def with_surrogates(text: Column, key: str) -> Column:
    """Struct of the ``text`` with surrogates and the ``kinds`` replaced, one for each place. Null stays null."""
    secret = blake2b(key.encode(), digest_size=32).digest()

    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            asked = pc.fill_null(pc.match_substring_regex(texts, _HINT), False).to_pylist()
            found = [replaced(texts[i].as_py(), secret) if ask else None for i, ask in enumerate(asked)]
            if any(asked):
                new = pa.array([f and f[0] for f in found], pa.string())
                texts = pc.if_else(pa.array(asked), new, texts)
            yield pa.StructArray.from_arrays(
                [texts, pa.array([f[1] if f else [] for f in found], pa.list_(pa.string()))], names=["text", "kinds"]
            )

    return text_udf(replace, RESULT_TYPE)(text)


def surrogate_key(spark: SparkSession) -> str:
    """The session's secret key for surrogates, from ``KEY_SETTING``; a new random one where it is not set."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def replace_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many places were replaced."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", with_surrogates(F.col("text"), surrogate_key(spark)).alias("found"))
    return found.select("doc_id", "found.text", F.size("found.kinds").alias("n_replaced"), F.array_sort(F.array_distinct("found.kinds")).alias("kinds"))


def with_private_text_replaced(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates in their texts; ``n_chars`` follows the new text."""
    new = with_surrogates(F.col("text"), surrogate_key(spark))["text"]
    docs = docs.withColumn("text", new)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs
