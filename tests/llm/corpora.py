"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key document size count digest serial fingerprint chunk row score verdict cluster host path "
    "cell tile start part content kept shard position spans pages"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "one", "b"),
    (5, "Two  WORDS", "b"),
    (6, "two words", ""),
    (7, "ÉCOLE İ K \U0001f600 no break nul\x00byte line end\x85", "é"),
    (8, "École İ K \U0001f600 no break nul\x00byte line end\x85", "\U0001f600"),
    (9, "école i k \U0001f600 no break nul\x00byte line end\x85", "￮"),
    (10, random_text(1, 60_000), "a"),
    (11, random_text(2, 40), "b"),
    (11, random_text(2, 40), "b"),
    (12, random_text(3, 40), None),
    (12, random_text(4, 40), "a"),
    (None, random_text(3, 40), "a"),
    (None, random_text(5, 40), None),
    (None, None, None),
    (-(2**63), random_text(4, 40), "b"),
    (2**63 - 1, random_text(6, 40), "b"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"a.b": create_map(lit(1), lit(2))})


def documents(spark, records) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) or (id, text, source) tuples, with conflicting columns."""
    return with_conflicting_columns(
        table(spark, records, DOCUMENT_SCHEMA).repartition(3)
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table without Spark."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
