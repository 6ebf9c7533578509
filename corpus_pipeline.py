"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the
`documents` and `labels` tables. Every stage except the last returns unmodified rows of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession

from tradeflow.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tradeflow.llm.mixing import apply_mix
from tradeflow.llm.packing import pack_documents
from tradeflow.llm.plans import plan_default_mix, train_default_toxicity_model
from tradeflow.llm.simhash import drop_near_duplicates
from tradeflow.llm.toxicity import drop_toxic
from tradeflow.sources.tables import read_table
from tradeflow.sources.workspace import new_scratch_path, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_default_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_path(spark, "digests"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample using the default source mix. Each document appears zero, one or two times."""
    return apply_mix(docs, plan_default_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a sequence and offset. Duplicates never share a sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
