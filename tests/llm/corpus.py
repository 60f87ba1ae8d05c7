"""Helpers for building small synthetic text corpora."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from aftercast.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "word",
    "?!",
    "  two  spaces   and a tail  ",
    "it's 12345, we'll see \x00\x1c\x85\xa0 there",
    "Ünïcödé İstanbul straße é 日本語のテキスト。 🙂👩‍👩‍👧 𝔘𝔫𝔦 ▁marked▁▁",
    "<s> </s> <unk> <0x41> <|endoftext|>",
]

# Column names that the operators use internally, added to inputs to test for name collisions.
COLLIDING_COLUMNS = """
    row row_key text_key name content place node links size data digest found ids decoded coded n_tokens spans
    signature grade rating score match item_id contaminated start end host path rule verdict kept payload
""".split()


def generate_prose(random: Random, num_words: int) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution, mixed with stop words."""
    syllables = "ba de ki lo mu na re si to vu ché ño ül zy".split()

    def generate_word() -> str:
        if random.random() < 0.3:
            return random.choice("the of and to in a is it".split())
        return "".join(random.choices(syllables, k=random.randint(2, 4)))

    return " ".join(
        generate_word() + random.choices(["", ",", "."], [12, 1, 1])[0]
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (id, text) rows, plus extra columns that must not interfere with the operators."""
    return with_colliding_columns(table(spark, rows, "doc_id long, text string"))


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign ids to ``texts`` and the edge-case texts, then append a duplicate row, a duplicate id and two null ids."""
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, texts[-1]),
        (None, "a text without an id"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"(?:[^\W_]|[\u0300-\u036f])+", (text or "").lower())
