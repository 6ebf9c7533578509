from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, unhex

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents
from tests.support import (
    append_file,
    assert_matches_sql,
    collect_dicts,
    physical_plan,
    rows,
    table,
)
from tradeflow.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tradeflow.llm.plans import exact_copies
from tradeflow.llm.plans_sql import EXACT_DUPLICATES_SQL


def run_exact_dedup(spark, records, index):
    result = find_exact_duplicates(documents(spark, records), index)
    return rows(result.select("doc_id", "keep_id", "group_size", "kept"))


def test_plan_matches_reference_sql(spark, data_dir):
    assert_matches_sql(exact_copies(spark, data_dir), EXACT_DUPLICATES_SQL, data_dir)


def test_edge_cases_deduplicate_to_one_row_per_text(spark, tmp_path, many_tasks):
    ids_by_digest = {}
    for doc_id, text, _ in EDGE_CASE_DOCUMENTS:
        ids_by_digest.setdefault(
            sha256((text or "").encode().lower()).digest(), []
        ).append(doc_id)
    keep_ids = {
        digest: max(set(ids) - {None}, default=None)
        for digest, ids in ids_by_digest.items()
    }

    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    index = DigestIndex(spark, str(tmp_path / "it's an index"))
    result = find_exact_duplicates(docs, index)
    expected = [
        (doc_id, keep_ids[digest], len(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]
    assert rows(result.select("doc_id", "keep_id", "group_size", "digest")) == rows(
        expected
    )
    assert rows(result.filter("kept").select("digest", "doc_id")) == rows(
        list(keep_ids.items())
    )

    deduped = drop_exact_duplicates(docs, index)
    assert deduped.dtypes == docs.dtypes
    assert rows(deduped.select("doc_id")) == rows(
        [(keep_id,) for keep_id in keep_ids.values()]
    )
    assert set(rows(deduped.select("doc_id", "text", "source"))) <= set(
        EDGE_CASE_DOCUMENTS
    )


def test_reopened_index_deduplicates_against_earlier_batches(spark, tmp_path):
    first_batch = [(1, "a"), (2, "A"), (3, "b")]
    second_batch = [(7, "B"), (8, "c"), (9, "C")]
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    assert run_exact_dedup(spark, first_batch, index) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]

    other_session = spark.newSession()
    reopened = DigestIndex(other_session, str(tmp_path))
    for _ in range(2):
        actual = run_exact_dedup(other_session, second_batch, reopened)
        assert actual == [(7, 3, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
    assert sorted(
        row["keep_id"] for row in collect_dicts(spark.read.parquet(str(tmp_path)))
    ) == [2, 3, 9]
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=4)


def test_index_is_bucketed_sorted_and_not_shuffled_on_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=5)
    digests_df = spark.range(500).select(
        unhex(md5(col("id").cast("string"))).alias("digest")
    )
    index.admit(digests_df.withColumn("keep_id", lit(0)))
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist() for path in tmp_path.glob("*.parquet")
    ]
    assert len(digests_per_file) == 5 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    plan = physical_plan(index.join(digests_df, "left_anti"))
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("bucketed_")
    ]


@pytest.mark.parametrize("buckets", [None, 5])
def test_rebuild_compacts_all_batches_into_one_file_per_bucket(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for start_id in (0, 100):
        run_exact_dedup(
            spark, [(n, f"text {n}") for n in range(start_id, start_id + 100)], index
        )
    with pytest.raises(ValueError, match="apart"):
        index.rebuilt(str(tmp_path / "old/new"))

    rebuilt = index.rebuilt(str(tmp_path / "new"), buckets)
    assert [
        len(list(tmp_path.glob(f"{name}/*.parquet"))) for name in ("old", "new")
    ] == [4, buckets or 2]
    actual = run_exact_dedup(
        spark, [(500, "Text 7"), (501, "text 107"), (502, "unseen")], rebuilt
    )
    assert actual == [(500, 7, 1, False), (501, 107, 1, False), (502, 502, 1, True)]


def test_index_ignores_uncommitted_files_from_failed_write(spark, tmp_path):
    uncommitted = table(
        spark, [(sha256(b"a").digest(), 0)], "digest binary, keep_id long"
    )
    append_file(uncommitted, tmp_path / "_temporary/0/task_1_0001_m_000007")
    assert run_exact_dedup(spark, [(5, "a")], DigestIndex(spark, str(tmp_path))) == [
        (5, 5, 1, True)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert drop_exact_duplicates(
        documents(spark, []), DigestIndex(spark, str(tmp_path))
    ).isEmpty()
