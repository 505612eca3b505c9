"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import create_df

SCHEMA = "doc_id long, text string, lang string, source string"

_COMMON_WORDS = "the of and to a in is that it for was on".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()

# Names that the operators use for their internal columns, and two that need quoting.
CONFLICTING_COLUMNS = (
    *"row size count key salt digest words node identity match version group rank".split(),
    *"_range _key _amount _place _salt _salts _owner _found _fields _group _content".split(),
    *"_member _identity _words _reference _file _folder _own _above a.b c`d".split(),
)


def prose(seed: int, length: int) -> str:
    """Generate sentences that mix synthetic words with common stop words."""
    rng, words = random.Random(seed), []
    for position in range(length):
        if rng.random() < 0.4:
            (word,) = rng.choices(
                _COMMON_WORDS, [1 / rank for rank in range(1, len(_COMMON_WORDS) + 1)]
            )
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        words.append(
            word.title()
            if position % 9 == 0
            else word + "." if position % 9 == 8 else word
        )
    return " ".join(words)


def junk(seed: int, length: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed, length).split()
    return [
        " ".join(word + "$$$" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[:4] for _ in range(length // 4)),
    ][seed % 4]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, defaulting lang and source if omitted."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_df(spark, SCHEMA, padded_rows)


def make_numbered_docs(spark: SparkSession, texts) -> DataFrame:
    return table(spark, enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, and duplicate texts, rows and ids."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n\x0b\x0c\r ", None, "web"),
        (4, prose(1, 80), "en", None),
        (4, prose(1, 80), "en", None),
        (5, prose(1, 80).upper(), "en", "books"),
        (6, prose(2, 70), "fr", "books"),
        (6, prose(3, 70), "fr", "books"),
        (None, prose(2, 70), "en", "web"),
        (None, prose(4, 60), None, None),
        (None, None, None, None),
        (-7, "Été À 😀 \x1c\x85 İ ſ\x00 tail", "en", "web"),
        (8, prose(5, 30_000), "en", "web"),
        (2**62, "x" * 50_000, "en", "web"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))
