"""Small test corpora and DataFrame helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

_SYLLABLES = (
    "ba be bo da di du ka ki ko la le lu ma mi mo na ne ra ri ro sa se tü té".split()
)


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` synthetic words with few duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Generate a text of ``count`` synthetic words."""
    return " ".join(words(seed, count))


# Null and duplicate IDs, duplicate rows, and texts that are null, blank, unusual or very long.
EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (None, generate_text(9004, 40)),
    (None, None),
    (9005, generate_text(9005, 40)),
    (9005, generate_text(9005, 40)),
    (9005, generate_text(9006, 40)),
    (-9007, "\x00 日本語 😀 İß\u00a0 e\u0301 <|endoftext|>"),
    (2**62, generate_text(9008, 60_000)),
]


def documents(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    ids, texts = list(zip(*docs)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("clash") for name in (*names, "odd.name")})


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with `sort_rows`."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ``repr`` for a null-safe ordering."""
    return sorted(rows, key=repr)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))
