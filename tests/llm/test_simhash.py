import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
    split_words,
)
from tests.support import rows, table, work_done
from tradeflow.llm.ball_hashing import _build_bands, _flip_masks, find_hamming_edges
from tradeflow.llm.plans import near_copies
from tradeflow.llm.simhash import (
    _iter_shingles,
    drop_near_duplicates,
    find_near_duplicates,
)
from tradeflow.sources.workspace import materialize


def reference_simhash(text) -> int:
    words = [word.lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(num_nodes, edges) -> list[frozenset]:
    """Return the connected component of each node."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def hamming_components(hashes, radius=3) -> list[frozenset]:
    hashes = np.array(hashes, np.uint64)
    return reference_components(
        len(hashes),
        np.argwhere(np.bitwise_count(hashes[:, None] ^ hashes) <= radius).tolist(),
    )


def brute_force_near_duplicates(records) -> list[tuple]:
    ids = [record[0] for record in records]
    fingerprints = [reference_simhash(record[1]) for record in records]
    min_ids = [
        min({ids[i] for i in group} - {None}, default=None)
        for group in hamming_components(fingerprints)
    ]
    return list(zip(ids, fingerprints, min_ids))


def test_plan_matches_brute_force(spark, data_dir):
    expected = brute_force_near_duplicates(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    )
    assert rows(near_copies(spark, data_dir)) == rows(
        [(doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in expected]
    )


@pytest.mark.parametrize(
    "radius, cell_variants", [(0, 99), (1, 999), (2, 999), (3, 20_000), (4, 2**21)]
)
def test_components_match_brute_force_when_cells_are_split(
    spark, radius, cell_variants
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(400):
        base = rng.choice([fingerprints[2], rng.choice(fingerprints)])
        fingerprints.append(
            base
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2)))
        )
    fingerprints = list(set(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = find_hamming_edges(
        table(spark, enumerate(signed), "id long, fingerprint long"),
        radius,
        cell_variants,
    )
    pairs = rows(edges.selectExpr("a.id AS a", "b.id AS b"))
    assert reference_components(len(fingerprints), pairs) == hamming_components(
        fingerprints, radius
    )


@pytest.mark.parametrize("count", [2_000, 20_000])
def test_shuffle_volume_scales_linearly_with_fingerprint_count(spark, count):
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(count)]
    fingerprints_df = materialize(
        table(spark, enumerate(fingerprints), "id long, fingerprint long").coalesce(1)
    )
    with work_done(spark) as metrics:
        assert find_hamming_edges(fingerprints_df, 3).collect() == []
    assert count < metrics["rows_shuffled"] < 5 * count


def test_finds_edge_for_every_three_bit_difference(spark):
    rng, fingerprints = random.Random(0), []
    for bits in combinations(range(64), 3):
        fingerprints += [
            base := rng.getrandbits(64),
            base ^ sum(1 << bit for bit in bits),
        ]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = find_hamming_edges(
        table(spark, enumerate(signed), "id long, fingerprint long"), 3
    )
    pairs = rows(edges.selectExpr("a.id AS a", "b.id AS b"))
    assert set(pairs) == {(i + 1, i) for i in range(0, len(fingerprints), 2)}


@pytest.mark.parametrize(
    "radius, width", [(0, 64), (1, 32), (2, 21), (3, 1), (3, 16), (4, 12)]
)
def test_band_masks_cover_entire_hamming_ball(radius, width):
    band_masks = np.concatenate([band.masks for band in _build_bands(radius, width)])
    assert set(band_masks) == set(_flip_masks(range(64), radius - radius // 2))


def test_edge_cases_match_brute_force_and_deduplicate_to_one_row_per_group(
    spark, many_tasks
):
    base_text = random_text(9, 1500)
    records = EDGE_CASE_DOCUMENTS + [
        (100 + n, f"{base_text} {random_text(n, 4)}", "a") for n in range(60)
    ]
    docs = documents(spark, records)
    expected = brute_force_near_duplicates(records)
    actual = rows(
        find_near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
    )
    assert rows(
        [(doc_id, fp % 2**64, min_id) for doc_id, fp, min_id in actual]
    ) == rows(expected)

    deduped = drop_near_duplicates(docs)
    groups = set(hamming_components([row[1] for row in expected]))
    assert deduped.dtypes == docs.dtypes and max(map(len, groups)) > 50
    assert rows(deduped.select("doc_id")) == rows(
        [(expected[min(group)][2],) for group in groups]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@given(st.text("aB \n\x0b\x1cé", max_size=40), st.integers(1, 5), st.integers(1, 12))
def test_shingles_are_independent_of_chunk_size(text, shingle_words, chunk_bytes):
    words = text.encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    actual = [
        shingle
        for chunk in _iter_shingles(text.encode(), shingle_words, chunk_bytes)
        for shingle in chunk
    ]
    assert actual == [
        b" ".join(words[start : start + shingle_words]) for start in starts
    ]
