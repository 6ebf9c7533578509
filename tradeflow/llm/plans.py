"""Predefined pipelines that run the operators on a data directory. Each takes `(spark, data_dir)`.

The directory holds `documents` (`doc_id`, `text`, `source`), `labels` (`doc_id`, `quality`, `toxic`),
`pages` (`page_id`, `url`) and `embeddings` (`vec_id`, `embedding`). A plan needs only those it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tradeflow.llm.exact_dedup import DigestIndex, find_exact_duplicates
from tradeflow.llm.mixing import MixPlan, plan_mix, round_robin_weights
from tradeflow.llm.multi_index import build_index
from tradeflow.llm.neighbours import (
    estimate_candidates_for_recall,
    find_nearest_neighbours,
)
from tradeflow.llm.packing import pack_documents
from tradeflow.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tradeflow.llm.simhash import find_near_duplicates
from tradeflow.llm.substring_dedup import remove_repeated_passages
from tradeflow.llm.token_files import resolve_tokenizer_path, write_tokens
from tradeflow.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tradeflow.llm.url_filter import Rule, classify_urls, split_url
from tradeflow.sources.tables import read_table
from tradeflow.sources.workspace import new_scratch_path

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, capped at two epochs, with round-robin source weights 3, 1, 2."""
    return plan_mix(docs, round_robin_weights(3, 1, 2), size_factor=1.5, max_epochs=2)


def is_held_out() -> Column:
    """Return true for the third of `doc_id`s held out for testing. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_default_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard positions in the default mix."""
    mix = plan_default_mix(read_table(spark, data_dir, "documents"))
    positions = sort_array(collect_list(struct("shard", "position")))
    formatted_positions = transform(
        positions, lambda pos: concat_ws(":", pos["shard"], pos["position"])
    )
    draws_per_doc = mix.draws.groupBy("source_no", "serial").agg(
        F.sum("words").alias("taken"),
        array_join(formatted_positions, ",").alias("places"),
    )
    return (
        mix.documents.join(draws_per_doc, ["source_no", "serial"], "left")
        .select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "places",
        )
        .fillna({"taken": 0, "places": ""})
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the regex matches, plus all spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("spans", lambda span: ~span["confirmed"])), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 words and return each piece's position."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to host reputation.

    A page is joined to its document by the id at the end of its URL path. It counts as bad if that
    document is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    is_bad = (F.max("toxic") == 1).eqNullSafe(True) | (
        F.min("quality") == 0
    ).eqNullSafe(True)
    labels = read_table(spark, data_dir, "labels").dropna(
        "all", subset=["toxic", "quality"]
    )
    url_doc_id = regexp_extract(
        split_url(col("url"))[1], r"/([0-9]+)(?:/|\.html?)?\z", 1
    ).try_cast("long")
    outcomes = pages.select("url", url_doc_id.alias("doc_id")).distinct()
    outcomes = outcomes.join(
        labels.groupBy("doc_id").agg(is_bad.alias("bad")), "doc_id"
    )
    return classify_urls(pages, outcomes, URL_RULES)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents into a new digest index and map each to the one retained by deduplication."""
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    duplicate_groups = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), index
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return duplicate_groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token files and return each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenized_docs = write_tokens(
        docs, new_scratch_path(spark, "tokens"), tokenizer, end_id=2
    ).documents()
    n_tokens = (octet_length("ids") / 4).cast("long").alias("n_tokens")
    return tokenized_docs.select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the spans of its offending sentences."""
    model = train_default_toxicity_model(spark, data_dir)
    spans = transform(
        "offending", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        array_join(spans, ",").alias("offending"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    ).documents
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming radius 3)."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return components.select("doc_id", fingerprint, "component_id")


def similar_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each one whose id is divisible by `every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(col("vec_id") % every == 0)
    return find_nearest_neighbours(
        index, queries, k, estimate_candidates_for_recall(index, queries, k)
    )
