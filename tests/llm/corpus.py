"""Builders for small synthetic text corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.sources.frames import create_small_df

SYLLABLES = "ka lo mi ren tu sa vel or in da pe qui".split()
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key",
    "id",
    "copy",
    "fingerprint",
    "score",
    "secrets",
    "seed",
    "tokens",
    "start",
    "part",
)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, num_sentences: int, length: int = 10) -> str:
    """Generate sentences of ``length`` words each. Different seeds give different text."""
    all_words = words(seed, num_sentences * length)
    offsets = range(0, len(all_words), length)
    return " ".join(
        " ".join(all_words[i : i + length]).capitalize() + "." for i in offsets
    )


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    long_text = "\n".join(generate_text(1000 + line_no, 20) for line_no in range(150))
    return [
        (901, None),
        (902, ""),
        (903, " \n\t "),
        (904, long_text),
        (905, generate_text(905, 6)),
        (905, generate_text(905, 6)),
        (906, generate_text(906, 6)),
        (906, generate_text(907, 6)),
        (None, generate_text(908, 6)),
        (None, None),
        (909, "İstanbul \u00a0 ΟΔΟΣ 😀 e\u0301 漢字 \x01 <|endoftext|> it's\r\n"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 2) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, a null ``lang`` and the ``COLLIDING_COLUMNS``."""
    df = create_small_df(spark, rows, "doc_id long, text string").coalesce(partitions)
    extra_columns = {name: lit("extra") for name in COLLIDING_COLUMNS}
    return df.withColumns({"lang": lit(None).cast("string"), **extra_columns})


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}
