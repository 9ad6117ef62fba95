"""Synthetic test texts and helpers for building and reading tables."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sto", "ve", "dra", "é", "zu", "an", "ti")

# Synthetic edge cases: blanks, unusual whitespace, special tokens, non-Latin scripts, a long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  words\n",
    "It's <|endoftext|> and <|startoftext|>x<s> </s> <|ENDOFTEXT|>, a^b ^ ^^",
    "ΟΔΟΣ ΟΔΟΣ. İstanbul e\u0301 \u0301x ﬁne\u00a0no-break\u2003em ▁ a▁ b",
    "汉字没有空格。かな 🙂🙂 \x00\x1c\x85 end.,'s e.g., 3.14,5",
    "x" * 3_000,
)


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` synthetic words from random syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a Parquet table without using Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
