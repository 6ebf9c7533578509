import random

import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_text, split_words
from tests.support import assert_matches_sql, collect_dicts, physical_plan, rows
from tradeflow.llm.plans import repeated_passages
from tradeflow.llm.plans_sql import REPEATED_PASSAGES_SQL
from tradeflow.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(records, window):
    def ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    tokenized = [(record[0], split_words(record[1])) for record in records]
    min_doc_ids = {}
    for doc_id, words in sorted(
        (doc for doc in tokenized if doc[0] is not None), reverse=True
    ):
        min_doc_ids |= dict.fromkeys(ngrams(words), doc_id)
    for doc_id, words in tokenized:
        starts = [
            i
            for i, ngram in enumerate(ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text.decode()


def test_plan_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        repeated_passages(spark, data_dir), REPEATED_PASSAGES_SQL, data_dir
    )


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (4, 9), (13, 2)])
def test_overlapping_and_cyclic_passages_match_brute_force(
    spark, many_tasks, window, vocabulary
):
    rng = random.Random(window)
    texts = [random_text(n, rng.randrange(60), vocabulary) for n in range(120)] + [
        "a b " * n for n in (9, 30, 7)
    ]
    for _ in range(120):
        left_words, right_words = (rng.choice(texts).split() for _ in range(2))
        texts.append(
            "\n".join(
                left_words[rng.randrange(20) :] + right_words[: rng.randrange(40)]
            )
        )
    rng.shuffle(texts)
    records = list(enumerate(texts))
    result = remove_repeated_passages(
        documents(spark, records), window, chunk_bytes=2000, bucket_edges=1000
    )
    assert rows(result.documents) == rows(list(brute_force_dedup(records, window)))


def test_long_passage_yields_compact_spans_referencing_source_document(spark):
    passage = random_text(0, 5000)
    records = [(1, f"a b {passage} c"), (2, f"d {passage}"), (3, random_text(1, 50))]
    result = remove_repeated_passages(documents(spark, records))
    spans = collect_dicts(result.spans)
    assert {
        (span["doc_id"], span["source_id"], span["source_start"] - span["start"])
        for span in spans
    } == {(2, 1, 1)}
    assert sorted((span["start"], span["end"]) for span in spans) == [
        (1, 14),
        (2, 5000),
        (4988, 5001),
    ]
    assert "Bucketed: true" in physical_plan(result.documents)


@pytest.mark.parametrize(
    "records",
    [EDGE_CASE_DOCUMENTS + [(13, random_text(1, 59_000))], [(1, None), (2, "")], []],
)
def test_edge_cases_match_brute_force(spark, records):
    result = remove_repeated_passages(documents(spark, records))
    assert rows(result.documents) == rows(list(brute_force_dedup(records, 13)))
