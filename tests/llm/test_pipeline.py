from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_sample_rows,
    split_words,
)
from tests.support import collect_dicts, rows, table
from tradeflow.sources.tables import read_table
from tradeflow.sources.workspace import materialize


def test_each_stage_processes_previous_stage_output(spark, large_dir):
    results = [read_table(spark, large_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], large_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, clean, exact_deduped, near_deduped, mixed = (
        Counter(rows(result)) for result in results[:-1]
    )
    assert (
        raw > clean > exact_deduped > near_deduped
        and set(mixed) < set(near_deduped)
        and set(mixed.values()) == {1, 2}
    )

    labels = read_sample_rows(large_dir, "labels", "doc_id", "toxic")
    clean_ids = {row[0] for row in clean}
    assert sum(
        (doc_id in clean_ids) == bool(toxic) for doc_id, toxic in labels
    ) < 0.01 * len(labels)
    assert len(exact_deduped) == len({row[1].encode().lower() for row in clean})
    packed_word_counts = Counter()
    for piece in collect_dicts(results[-1]):
        packed_word_counts[piece["doc_id"]] += piece["size"]
    assert packed_word_counts == {
        row[0]: copies * len(split_words(row[1])) for row, copies in mixed.items()
    }


@pytest.mark.parametrize("records", [EDGE_CASE_DOCUMENTS, []])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, records):
    documents(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [
        (record[0], toxic)
        for record, toxic in zip(records, [1, None, 0, 0, 0, 0, 0, 0, 0, 0])
    ]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_ids = {
        piece["doc_id"]
        for piece in collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    }
    blank_ids = {1, 2, 3}
    exact_duplicate_ids = {7, -(2**63)}
    near_duplicate_ids = {6}
    assert (
        packed_ids
        == {record[0] for record in records}
        - blank_ids
        - exact_duplicate_ids
        - near_duplicate_ids
    )
