"""Near-duplicate document detection using SimHash (Charikar, 2002; Manku et al., 2007)."""

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    nullif,
    struct,
)
from xxhash import xxh64_intdigest

from tradeflow.llm.ball_hashing import BITS, find_hamming_edges
from tradeflow.llm.corpus import fetch_documents, row_key, sanitised_text
from tradeflow.operators.components import connected_components
from tradeflow.operators.skew import join_skewed_groups
from tradeflow.sources.workspace import materialize

HASH_SEED = 42
_MAX_DOC_ID = 2**63 - 1
# Words and their hashes use many times the memory of the raw text, so long texts are processed in segments.
_SEGMENT_BYTES = 1 << 18
_SPACE = re.compile(rb"\s")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a non-null text, as a long.

    ASCII letters are lowercased. Each shingle of `shingle_words` words (all words if there are fewer) is
    joined by spaces and hashed with XXH64. A bit is set if it is set in over half of those hashes.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        for shingles in _iter_shingles(data, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.uint32)
            )
            num_shingles += len(hashes)
        return np.packbits(bit_counts > num_shingles // 2).tobytes()

    @arrow_udf("long")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(value.as_py()) for value in texts),
                np.int64,
            )
        )

    return fingerprint_batch(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents (`doc_id`, `text`) by transitively linking fingerprints within Hamming distance `radius`.

    Returns one row per input row: `doc_id`, `fingerprint`, `component_id` (the smallest id in its
    connected component), `group` (that document's fingerprint, unique even if ids are not) and `row_key`.

    Fingerprints are deduplicated first, so exact duplicates add no search cost. A null or empty text has
    fingerprint 0 and is linked like any other; long texts are not truncated. Duplicate rows get the same
    result. Sharing an id does not link rows. Null ids are ignored when choosing `component_id`, which
    is null only if all ids in the group are null. Empty input produces empty output.
    """
    if shingle_words < 1 or radius < 0:
        raise ValueError("shingle_words must be positive and radius not negative")
    hashed_docs = materialize(
        docs.select(
            row_key(), simhash(sanitised_text(), shingle_words).alias("fingerprint")
        )
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            coalesce(F.min("row_key.doc_id"), lit(_MAX_DOC_ID)).alias("id"),
            count("*").alias("copies"),
        )
    )
    components = connected_components(find_hamming_edges(fingerprints, radius)).select(
        "node.fingerprint", "component"
    )
    min_node = coalesce("component", struct("id", "fingerprint")).alias("least")
    groups = materialize(
        fingerprints.join(components, "fingerprint", "left").select(
            "fingerprint", "copies", min_node
        )
    )
    doc_id = col("row_key.doc_id")
    return join_skewed_groups(hashed_docs, groups, "fingerprint", "copies").select(
        doc_id,
        "fingerprint",
        coalesce(nullif(col("least.id"), lit(_MAX_DOC_ID)), doc_id).alias(
            "component_id"
        ),
        col("least.fingerprint").alias("group"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row per `find_near_duplicates` group: the one with the smallest id, with all its columns."""
    canonical_key = min_by("row_key", struct(isnull("doc_id"), "row_key")).alias(
        "row_key"
    )
    keep_keys = (
        find_near_duplicates(docs, shingle_words, radius)
        .groupBy("group")
        .agg(canonical_key)
        .select("row_key")
    )
    return fetch_documents(docs, keep_keys, row_key()).select("document.*")


def _iter_shingles(
    text: bytes, length: int, segment_bytes: int = _SEGMENT_BYTES
) -> Iterator[Iterator[bytes]]:
    """Yield a text's lowercased shingles one segment at a time, carrying trailing words into the next segment."""
    words, start, num_words = [], 0, 0
    while start < len(text):
        end = (
            space.end()
            if (space := _SPACE.search(text, start + segment_bytes))
            else len(text)
        )
        new_words = text[start:end].lower().split()
        words, start, num_words = (
            words[max(len(words) - length + 1, 0) :] + new_words,
            end,
            num_words + len(new_words),
        )
        yield map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
        )
    if 0 < num_words < length:
        yield iter([b" ".join(words)])
