import random
from collections import Counter, defaultdict

from pyspark.sql.functions import length, lit

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_dicts, rows
from tradeflow.llm.packing import best_fit, pack_documents
from tradeflow.llm.plans import packed_sequences


def validate_and_count_bins(pieces, records, capacity=2048, max_per_source=3) -> int:
    """Assert that every word is packed exactly once and all bin constraints hold, then return the bin count."""
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in records]
    expected = [
        (doc_id, pos, min(n - pos, capacity))
        for doc_id, n in sizes
        for pos in range(0, n or 1, capacity)
    ]
    assert Counter(
        (piece["doc_id"], piece["start"], piece["size"]) for piece in pieces
    ) == Counter(expected)
    bins = defaultdict(list)
    for piece in pieces:
        bins[piece["bin_id"]].append(piece)
    assert all(piece["size"] == 0 for piece in bins.pop(None, []))
    for bin_pieces in bins.values():
        used = 0
        for piece in sorted(bin_pieces, key=lambda piece: piece["bin_offset"]):
            assert piece["bin_offset"] == used
            used += piece["size"]
        assert used <= capacity and len(
            {piece["cluster"] for piece in bin_pieces}
        ) == len(bin_pieces)
        assert (
            max(Counter(piece["source"] for piece in bin_pieces).values())
            <= max_per_source
        )
    return len(bins)


def test_best_fit_selects_fullest_compatible_bin():
    rng = random.Random(0)
    sources = [0, 0, 1, 70]
    clusters = [None, *range(9)]
    items = [
        (rng.randint(1, 30), rng.choice(sources), rng.choice(clusters))
        for _ in range(600)
    ]
    bins = []
    for (size, source, cluster), placement in zip(
        items, best_fit(items, 50, per_source=2), strict=True
    ):
        candidates = [
            (-used, bin_id)
            for bin_id, bin_items in enumerate([*bins, []])
            if (used := sum(item[0] for item in bin_items)) + size <= 50
            and sum(item[1] == source for item in bin_items) < 2
            and (cluster is None or all(item[2] != cluster for item in bin_items))
        ]
        neg_used, bin_id = min(candidates)
        assert placement == (bin_id, -neg_used)
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append((size, source, cluster))


def test_plan_packs_sequences_near_capacity(spark, large_dir):
    pieces = collect_dicts(packed_sequences(spark, large_dir))
    num_bins = validate_and_count_bins(
        pieces, read_sample_rows(large_dir, "documents", "doc_id", "text", "source")
    )
    assert sum(piece["size"] for piece in pieces) > 0.99 * 2048 * num_bins


def test_packing_edge_cases_and_skewed_duplicates_is_independent_of_partitioning(
    spark, many_tasks
):
    records = EDGE_CASE_DOCUMENTS + [(20, "the same row", "hot")] * 5000
    records += [(n, random_text(n, 9), "hot") for n in range(99)]
    pieces = collect_dicts(pack_documents(documents(spark, records), pool_pieces=500))
    validate_and_count_bins(pieces, records)
    assert (
        max(
            Counter(piece["bin_id"] >> 32 for piece in pieces if piece["size"]).values()
        )
        < 600
    )
    assert rows(
        pack_documents(documents(spark, records[::-1]).coalesce(1), pool_pieces=500)
    ) == rows(pieces)


def test_accepts_custom_size_and_cluster_expressions(spark):
    docs = documents(spark, [(1, "aaaa", "a"), (2, "aaaa", "b"), (3, None, "c")])
    packed = pack_documents(
        docs, capacity=8, size=length("text"), cluster=lit(None).cast("string")
    )
    assert rows(packed.select("doc_id", "bin_id", "bin_offset")) == [
        (1, 0, 0),
        (2, 0, 4),
        (3, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
