"""Helpers for building small synthetic test corpora."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "x" * 5000,
    "Ünï ÇODE ß 漢字 😀 é    ΣΑΣ.",
    "nul\0byte\x1f tab\tcr\r\n  end  ",
    "it's  <|endoftext|> 3.14, 1,000... \n\n\nnext",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row root group tile content count copy score toxic text_hash spans kind start end piece length ids size key hex "
    "word kept docs findings rejected"
).split()


def make_random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) rows, with an extra column for each conflicting name."""
    table = pa.table(
        [[row[index] for row in rows] for index in (0, 1)], schema=DOCUMENT_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


def write_documents(data_dir: Path, texts: list[str | None]) -> str:
    pq.write_table(
        pa.table([range(len(texts)), texts], schema=DOCUMENT_SCHEMA),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


def read_table_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


def tokenizer_path(filename: str) -> str:
    return os.path.join(tokenizer_dir(), filename)
