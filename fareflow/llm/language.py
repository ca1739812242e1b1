"""Language identification by compression.

Each language has a dictionary of sample text. A document is compressed once
with every dictionary, and the language whose dictionary leaves the fewest bytes
wins. Where the runner-up comes close, the document is rejected: it is too short,
too mixed or not in any known language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import read_table, text_udf
from fareflow.llm.text import text_bytes

UNDETERMINED = "und"

# Sample per language: this many documents on average, one piece of each.
SAMPLE_DOCUMENTS = 800
PIECE_CHARS = 400
DICTIONARY_BYTES = 64 << 10

# Long texts are compressed in blocks, so that the dictionary counts in every
# part of them and not only at the start.
BLOCK_BYTES = 4096
# A block shorter than this is compressed as several copies of itself; alone it
# would be stored raw, at the same size for every language.
SHORT_BYTES = 512
COPIES = 4
LEVEL = 5

# Share of the runner-up's bytes by which the winner must be smaller.
MIN_MARGIN = 0.005

RESULT_TYPE = "struct<lang: string, score: double, rejected: boolean>"


def letters_only(texts: pa.Array) -> pa.Array:
    """Lower-case words between single spaces; digits, punctuation and line breaks say nothing about the language."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    return pc.replace_substring_regex(lowered, r"[^\p{L}]+", " ")


def fit_dictionaries(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """A dictionary for each non-null value of ``lang``, from a bounded sample of its documents.

    On average ``sample_documents`` documents of each language are taken, chosen
    by a hash of the text, with one piece of ``PIECE_CHARS`` characters from
    anywhere in the text. Repeated pieces count once. Without labelled text there
    are no dictionaries.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("h"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_documents / n))])
    start = F.pmod(F.col("h"), F.greatest(F.lit(1), F.length("text") - PIECE_CHARS)) + 1
    pieces = (
        rows.where(F.pmod(F.col("h"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
        .select("lang", F.substring(F.col("text"), start.cast("int"), F.lit(PIECE_CHARS)).alias("piece"))
        .distinct()
        .toArrow()
    )
    found: dict[str, list[bytes]] = {k: [] for k in sorted(counts)}
    clean = letters_only(pieces["piece"].combine_chunks())
    for name, piece in sorted(zip(pieces["lang"].to_pylist(), clean.to_pylist())):
        found[name].append(piece.encode())
    out = {}
    for name, own in found.items():
        order = np.random.default_rng(0).permutation(len(own))
        out[name] = b" ".join(own[i] for i in order)[:dictionary_bytes]
    return out


def _sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    blocks = [b * COPIES if len(b) < SHORT_BYTES else b for b in blocks]
    return [sum(len(c.compress(b)) for b in blocks) for c in compressors]


def language(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """Struct of ``lang``, ``score`` and ``rejected`` for each text.

    ``lang`` is the language with the smallest compressed size; equal sizes go to
    the first name in alphabetical order. ``score``, from 0 to 1, is the share by
    which the winner beats the runner-up; with one language only it is 1.
    ``rejected`` is true where the score is below ``min_margin``. A text that is
    null or has no letter gets ``und``, 0 and true.
    """
    names = sorted(dictionaries)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = []
        for name in names:
            data = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False))
        for texts in batches:
            data, at = text_bytes(letters_only(texts))
            langs, scores = [], np.zeros(len(texts))
            for i in range(len(texts)):
                own = data[at[i] : at[i + 1]].tobytes()
                if not names or not own.strip():
                    langs.append(UNDETERMINED)
                    continue
                sizes = _sizes(own, compressors)
                best = min(range(len(names)), key=sizes.__getitem__)
                second = min(sizes[:best] + sizes[best + 1 :], default=None)
                langs.append(names[best])
                scores[i] = 1.0 if second is None else 1 - sizes[best] / second
            known = np.array([x != UNDETERMINED for x in langs], dtype=bool)
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores), pa.array(~known | (scores < min_margin))],
                names=["lang", "score", "rejected"],
            )

    return text_udf(predict, RESULT_TYPE)(text)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    Documents whose crc32 of the ID, as text, is divisible by 5 are held out of
    training. A document without an ID is neither held out nor learned from.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    learned = docs.where(~held_out & F.col("doc_id").isNotNull()).select("doc_id", "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), fit_dictionaries(learned)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose language is clear; those that the identification rejects go.

    Where no document has a language to learn from, nothing can be told and all stay.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return docs
    return docs.where(~language(F.col("text"), dictionaries)["rejected"])
