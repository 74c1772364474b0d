"""Synthetic text generators and DataFrame helpers for the corpus operator tests."""

import io
import random
import re
from contextlib import redirect_stdout

import pyarrow as pa

WORD = re.compile(r"[^\x20\x09-\x0D]+")

SYLLABLES = (
    (
        "ta",
        "re",
        "mon",
        "is",
        "el",
        "und",
        "pro",
        "ka",
        "li",
        "sor",
        "ven",
        "di",
        "o",
        "est",
    ),
    (
        "zhu",
        "wé",
        "yx",
        "qua",
        "ñi",
        "bö",
        "fy",
        "gu",
        "jah",
        "xo",
        "cui",
        "hw",
        "u",
        "ßa",
    ),
)

# Covers null, empty and blank text, whitespace variants, 2- to 4-byte UTF-8 characters, and NUL.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    " Two  words\n",
    "no\xa0break\u2003wide\x85next\x1cfile \xa0 \u3000\n end",
    "É ñ 日本語 😀😀 \0 İ ſ K",
    "line\nline\n\n \n \nline\r\nline",
)


def prose(seed, n_words=120, language=0):
    """Generate synthetic sentences with a skewed word distribution, as in natural language."""
    rng = random.Random(f"{seed}/{language}")
    words, starts_sentence = [], True
    for _ in range(n_words):
        word = "".join(
            rng.choices(SYLLABLES[language], k=rng.choice((1, 1, 2, 2, 3, 3, 4)))
        )
        punctuation = rng.choices(("", ",", "."), (16, 1, 2))[0]
        words.append((word.capitalize() if starts_sentence else word) + punctuation)
        starts_sentence = punctuation == "."
    return " ".join(words)


def junk(seed, n_words=120):
    """Generate low-quality text by applying one of four corruptions, selected by ``seed``."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    return (
        " ".join(word + 3 * rng.choice("#*$%") for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(n_words // 6)),
    )[seed % 4]


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    words = text.split()
    for position in positions:
        words[position % len(words)] = f"edit{position}"
    return " ".join(words)


def documents(spark, texts, ids=None, **columns):
    """Create a DataFrame of ``doc_id`` and ``text``, plus a constant column per extra keyword."""
    ids = range(len(texts)) if ids is None else ids
    table = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    table |= {name: pa.repeat(value, len(texts)) for name, value in columns.items()}
    return spark.createDataFrame(pa.table(table)).coalesce(2)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_records(df, *sort_cols):
    """Collect rows as dicts, sorted by ``sort_cols`` (default ``doc_id``) with nulls last."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["doc_id"]])
        .to_pylist()
    )
