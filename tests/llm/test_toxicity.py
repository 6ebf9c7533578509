import math
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts, physical_plan, rows, table
from tradeflow.llm.noisy_or import Bags, loss_gradient
from tradeflow.llm.plans import toxicity_scores
from tradeflow.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)


def create_labels_df(spark, records):
    return with_conflicting_columns(table(spark, records, "doc_id long, toxic int"))


def test_noisy_or_gradient_matches_finite_differences():
    per_bag = [True, False, True], [2, 0, 3], [0.0, 2.0, 0.0]
    bags = Bags(*map(np.array, (*per_bag, [0, 0, 1], [0, 0, 1, 2], [0, 1, 1, 0])))

    def loss(w0, w1, w_context, bias):
        p_clean = 1 / (
            1 + np.exp(bias + np.array([w0 + w1, w1, w0 + 2 * w_context, 0]))
        )
        return -np.log(
            (1 - p_clean[0] * p_clean[1] * p_clean[3] ** 2)
            * p_clean[2]
            * (1 - p_clean[3] ** 3)
        )

    params = np.array([0.5, 2.0, 0.7, -3.0])
    numeric_gradient = [
        (loss(*params + step) - loss(*params - step)) / 2e-6
        for step in np.eye(4) * 1e-6
    ]
    assert loss_gradient(bags, params) == pytest.approx(numeric_gradient, rel=1e-5)


@pytest.mark.parametrize(
    "folder, least_recall", [("data_dir", 0.6), ("large_dir", 0.8)]
)
def test_toxicity_scores_meet_holdout_recall_and_false_positive_targets(
    spark, request, folder, least_recall
):
    folder = request.getfixturevalue(folder)
    labels = dict(read_sample_rows(folder, "labels", "doc_id", "toxic"))
    scores_df = toxicity_scores(spark, folder)
    assert physical_plan(scores_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(scores_df)
    held_out = rows(scores_df.filter("held_out").select("doc_id", "predicted"))
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in held_out
        if doc_id in labels
    ]
    true_pos = outcomes.count((1, 1))
    false_neg = outcomes.count((1, 0))
    false_pos = outcomes.count((0, 1))
    assert true_pos >= least_recall * (
        true_pos + false_neg
    ) and false_pos <= 0.01 * len(outcomes)


def test_model_trained_on_document_labels_locates_toxic_sentence(spark):
    rng = random.Random(0)
    records = []
    labels = [(None, 1), (1, None), (0, 0)]
    for n in range(400):
        sentences = [random_text(1000 * n + i, 8, vocabulary=200) for i in range(10)]
        if n % 5 == 0:
            sentences[rng.randrange(10)] += f" grok{rng.choice(['ish', 'ed', 'ers'])}"
        records.append((n, ". ".join(sentences)))
        labels.append((n, int(n % 5 == 0)))
    docs_df = documents(spark, records + records[:9] + [(None, "x"), (1, None)])
    model = train_toxicity(docs_df, create_labels_df(spark, labels), max_rows=300)
    assert (
        train_toxicity(
            docs_df.coalesce(1), create_labels_df(spark, labels[::-1]), max_rows=300
        )
        == model
    )

    filler = ".\n".join(random_text(n, 8, vocabulary=200) for n in range(3000))
    text = f"É \U0001f600! {filler}. You «GROKKING» w1, é! {filler}"
    toxic, clean = sorted(
        collect_dicts(
            score_toxicity(documents(spark, [(1, text), (2, filler)]), model)
        ),
        key=str,
    )
    assert toxic["score"] > 0.9 and clean["score"] < 0.2 and not clean["offending"]
    assert [text[span["start"] : span["end"]] for span in toxic["offending"]] == [
        "You «GROKKING» w1, é"
    ]


def test_sentence_scores_are_aggregated_with_noisy_or(spark):
    model = ToxicityModel({"bad": math.log(4), "wor*": math.log(9)}, bias=-math.log(4))
    docs_df = documents(
        spark,
        [(1, "Fine 3.5. Bad, bad!\nwor\nworse bad"), (2, "..."), (3, None), (4, "bad")],
    )
    scores = rows(score_toxicity(docs_df, model).select("doc_id", "score"))
    assert dict(scores) == pytest.approx(
        {1: 1 - 0.8 * 0.5 * 0.8 * 0.1, 2: 0.0, 3: 0.0, 4: 0.5}
    )
    assert rows(drop_toxic(docs_df, model).select("doc_id")) == [(2,), (3,), (4,)]


@pytest.mark.parametrize("records", [EDGE_CASE_DOCUMENTS, []])
def test_drop_toxic_is_noop_without_training_labels(spark, records):
    docs_df = documents(spark, records)
    assert rows(
        drop_toxic(docs_df, train_toxicity(docs_df, create_labels_df(spark, [])))
    ) == rows(docs_df)
