"""Small test corpora. All texts are synthetic, and any corruption is intentional."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    score lang_pred size digest run row kept copies quota rate target label features n_tokens token_ids decoded
    content content_hash set_id root fingerprint changes licenses notices start a.b
""".split()

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly sh wh".split(),
    "de": "en er ch ie ge be ung sch ein keit lich pf tz ä ü ß".split(),
    "fr": "é è le ou eau ai oi ment que ier aux elle ré ç ê an".split(),
}
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_sentences: int, lang: str = "en") -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(4, 14), lang)).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


_LONG_TEXT = generate_text(random.Random(0), 24_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "x",
    "One two",
    "ONE TWO",
    "one  two ",
    "Ärger",
    "ärger",
    "12345 !?",
    "It's we'll 'tis ''d 'r 'l'll x\n's they're",
    "a<|endoftext|>b <|endoftext|>\n<s> </s> <unk>",
    "no\xa0 break \n wide　 ▁ mark▁  two\x85 end\n\nnext\n",
    "nul\0byte \x1c ﻿ 😀👍🏽 漢字かな İstanbul ΟΔΟΣ é ½²٣",
    "a" * 70_000,
    _LONG_TEXT,
    _LONG_TEXT + " and a last word",
]
# The edge-case texts, followed by a duplicate row, one ID with two texts, null IDs, and the min and max int64 IDs.
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, "en", f"s{doc_id % 3}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(100, "the very same row comes twice over", None, None)] * 2,
    (101, "one id with a first text", "de", ""),
    (101, "and the same id with another", "de", ""),
    (None, "x", None, "s0"),
    (None, "nobody knows my id", "fr", None),
    (None, None, None, None),
    (-(2**63), "at either end", "en", "s1"),
    (2**63 - 1, "at either end", "en", "s1"),
]


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) tuples, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=False)) for row in rows], SCHEMA
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(table(rows)).repartition(num_partitions)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def ordered(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `bag`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
