"""Synthetic test documents and a minimal reference word tokenizer."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Ünï ünï",
    "no break space \x1c\x85 \x00",
    "😀 beyond the basic plane 😀",
    "\n\nblank lines\n\n",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words, each two to eight letters long."""
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def make_documents_df(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return make_df(spark, DOCUMENTS_SCHEMA, records).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("mine") for name in names})


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
