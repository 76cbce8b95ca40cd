"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    "doc",
    "doc_rank",
    "doc_hash",
    "bytes",
    "start",
    "size",
    "shard",
    "line",
    "score",
    "fingerprint",
    "a.b",
]


def make_corpus(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def read_documents(folder: Path) -> list[Document]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ka ri to mé su na lo Be üx pi"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, empty and very long texts, duplicate rows, and IDs shared by different texts."""
    duplicate_text = generate_text(900, 60)
    return [
        (900, None),
        (901, ""),
        (902, " \n\t"),
        (903, duplicate_text),
        (903, duplicate_text),
        (904, duplicate_text),
        (905, generate_text(901, 40)),
        (905, generate_text(902, 40)),
        (None, duplicate_text + " \U0001f600 ÉÈ"),
        (None, None),
        (-7, "\x00 x"),
        (906, generate_text(903, 120_000)),
    ]


def to_row_multiset(result: DataFrame | Iterable, *columns: str) -> Counter:
    """Convert rows to a multiset of plain tuples."""

    def to_hashable(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(
        map(
            to_hashable,
            (
                result.select(*columns).collect()
                if isinstance(result, DataFrame)
                else result
            ),
        )
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
