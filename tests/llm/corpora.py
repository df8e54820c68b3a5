"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus some that are tricky to reference.
CLASHING_NAMES = """
    key _key _KEY_ _facts size copies group shard slot score kept fingerprint node repeats place
    target hash words template contaminated _bucket _spread _part _before count a.b
""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema) -> DataFrame:
    """Build a DataFrame with three partitions from ``rows``. Missing trailing values are null."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and long texts, duplicate rows and IDs, and unusual whitespace."""
    return [
        (900, None, "web"),
        (901, "", None),
        (902, " \t\r\n", "web"),
        (None, generate_text(903, 60), "web"),
        (None, generate_text(904, 60), "books"),
        (None, None, None),
        (905, generate_text(905, 70), "books"),
        (905, generate_text(905, 70), "books"),
        (905, generate_text(906, 70), "books"),
        (-907, "Ünï cöde AND\x0bcontrol\x0c\x1c\x00 𝄞 İß", "Ärchiv"),
        (2**62, generate_text(908, 60_000), "web"),
        (909, "x", "web"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CLASHING_NAMES})


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
