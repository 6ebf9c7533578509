"""Toxicity scoring with multiple-instance learning: a document is toxic if any of its sentences is.

Sentence scores are combined with noisy-OR and learned from document-level labels only. This lets the
model identify offending sentences, and keeps a long clean text from diluting a toxic sentence.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    log,
    when,
    xxhash64,
)

from tradeflow.llm.batches import split_by_size, slice_text_batches
from tradeflow.llm.corpus import bounded_sample, doc_id, sanitised_text
from tradeflow.llm.noisy_or import Bags, hazard_to_probability, fit_noisy_or, hazard
from tradeflow.llm.sentences import Sentences
from tradeflow.sources.workspace import materialize

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
MAX_CUES = 1_000

_BATCH_BYTES = 4 << 20
_OFFENDING_THRESHOLD = 0.5
_PRIOR_TEXTS = 4
_SHORT_TEXT_SENTENCES = 32
_SCORE_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


class ToxicityModel(NamedTuple):
    """Linear model in which a sentence's logit is `bias` plus the weights of the cues it contains.

    A cue is less likely to occur by chance in a short text, so `brevity` raises the logits of short texts.
    """

    weights: dict[str, float]
    bias: float
    brevity: float = 0.0

    def judge(self, text: Column) -> Column:
        """Return a struct of the text's `score` and `offending` sentences. The text must not be null."""
        cues = pa.array(self.weights, pa.string())
        weights = np.array(list(self.weights.values()))
        bias, brevity = self.bias, self.brevity

        def score_batch(texts: pa.Array) -> pa.StructArray:
            sentences = Sentences(texts)
            sentence_idx, cue_idx = sentences.hits(cues)
            base_logits = (
                bias
                + brevity
                * _brevity_feature(np.bincount(sentences.text_of))[sentences.text_of]
            )
            hazards = hazard(
                base_logits
                + np.bincount(sentence_idx, weights[cue_idx], len(sentences.text_of))
            )
            scores = hazard_to_probability(
                np.bincount(sentences.text_of, hazards, len(texts)).astype(float)
            )
            offending_idx = np.flatnonzero(
                hazard_to_probability(hazards) >= _OFFENDING_THRESHOLD
            )
            spans = [
                *sentences.spans(offending_idx),
                hazard_to_probability(hazards[offending_idx]),
            ]
            offending = pa.StructArray.from_arrays(spans, ["start", "end", "score"])
            offending_by_text = _group_by_text(
                offending, sentences.text_of[offending_idx], len(texts)
            )
            return pa.StructArray.from_arrays(
                [scores, offending_by_text], ["score", "offending"]
            )

        @arrow_udf(_SCORE_SCHEMA)
        def score_udf(texts: pa.Array) -> pa.Array:
            batch_ranges = split_by_size(
                pc.binary_length(texts).to_numpy(), _BATCH_BYTES
            )
            return pa.concat_arrays(
                [score_batch(texts[start:end]) for start, end in batch_ranges]
            )

        return score_udf(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_cues: int = MAX_CUES,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Train a model on the `text` of at most `max_rows` documents that have `labels` (`doc_id`, `toxic`).

    Spark samples the documents, selects the `max_cues` cues most associated with toxicity, and extracts
    per-sentence cue features. Only those features are collected to the driver for fitting. Cues with
    a higher log odds ratio get a smaller share of the L2 `penalty` (Wang and Manning, 2012).

    Labels that are null or have a null id are ignored. An id is toxic if any of its labels is, and
    duplicate texts count once. If there are no informative cues, for example with no labels or a
    single class, the model classifies everything as clean.
    """
    valid_labels = labels.select(doc_id(), col("toxic").cast("boolean")).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(bounded_sample(labels_by_id, "doc_id", max_rows))
    labelled_docs = docs.select(doc_id(), sanitised_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduped_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    sample = materialize(deduped_docs.select("text", "toxic").distinct())

    if not (cues := _select_top_cues(sample, max_cues)):
        return ToxicityModel({}, -math.inf)
    variances = np.square(list(cues.values())) / penalty
    weights, brevity, bias = fit_noisy_or(_build_bags(sample, list(cues)), variances)
    positive_weights = {
        cue: weight for cue, weight in zip(cues, weights.tolist()) if weight > 0
    }
    return ToxicityModel(positive_weights, bias, brevity)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score documents (`doc_id`, `text`) in a single pass, using only their text.

    Returns one row per input row: `doc_id`, a `score` from 0 to 1, and the `offending` sentences
    that score at least 0.5, as (`start`, `end`, `score`). Offsets are in code points, end exclusive.

    Texts that are null or have no words score 0, and long texts are not truncated. Null ids and
    duplicate rows are preserved. Empty input produces empty output.
    """
    return docs.select(doc_id(), model.judge(sanitised_text()).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    return docs.filter(model.judge(sanitised_text())["score"] < threshold)


def _select_top_cues(sample: DataFrame, max_cues: int) -> dict[str, float]:
    """Return the top cues by likelihood-ratio test, mapped to their smoothed log odds ratios.

    A cue must occur in at least two toxic documents, and at no less than twice its rate in clean ones.
    """

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _BATCH_BYTES):
            yield from Sentences(batch["text"]).cue_counts(
                batch["toxic"].to_numpy(zero_copy_only=False)
            )

    total_toxic, total_clean = sample.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    if not (total_toxic and total_clean):
        return {}
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = total_toxic / (total_toxic + total_clean)

    def g_test_term(observed: Column, base_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (toxic + clean) / base_rate)
        ).otherwise(0.0)

    ranked_cues = (
        sample.mapInArrow(count_cues, "cue string, texts long, marked long")
        .groupBy("cue")
        .agg(
            F.sum("marked").alias("toxic"),
            (F.sum("texts") - F.sum("marked")).alias("clean"),
        )
        .filter((toxic >= 2) & (toxic * total_clean >= 2 * clean * total_toxic))
        .orderBy(
            (
                g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
            ).desc(),
            "cue",
        )
        .select(
            "cue",
            log(
                (toxic / toxic_rate + _PRIOR_TEXTS)
                / (clean / (1 - toxic_rate) + _PRIOR_TEXTS)
            ),
        )
    )
    return dict(ranked_cues.take(max_cues))


def _build_bags(sample: DataFrame, cues: list[str]) -> Bags:
    """Collect the sample as bags of sentences, in an order independent of its partitioning."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _BATCH_BYTES):
            sentences = Sentences(batch["text"])
            sentence_idx, cue_idx = sentences.hits(pa.array(cues, pa.string()))
            hits = pa.StructArray.from_arrays(
                [cue_idx, np.diff(sentence_idx, prepend=-1) > 0], ["cue", "opens"]
            )
            yield pa.record_batch(
                {
                    "order": batch["order"],
                    "toxic": batch["toxic"],
                    "sentences": np.bincount(sentences.text_of, minlength=len(batch)),
                    "hits": _group_by_text(
                        hits, sentences.text_of[sentence_idx], len(batch)
                    ),
                }
            )

    schema = "order long, toxic boolean, sentences long, hits array<struct<cue: long, opens: boolean>>"
    with_sort_key = sample.withColumn("order", xxhash64("text", "toxic"))
    bags = with_sort_key.mapInArrow(extract_features, schema).toArrow().sort_by("order")
    hits = pc.list_flatten(bags["hits"])
    cue_idx, is_first_hit = (
        pc.struct_field(hits, name).to_numpy() for name in ("cue", "opens")
    )
    bag_idx = pc.list_parent_indices(bags["hits"]).to_numpy()[is_first_hit]
    n_sentences = bags["sentences"].to_numpy()
    n_unmatched = n_sentences - np.bincount(bag_idx, minlength=len(bags))
    return Bags(
        bags["toxic"].to_numpy(),
        n_unmatched,
        _brevity_feature(n_sentences),
        bag_idx,
        np.cumsum(is_first_hit) - 1,
        cue_idx,
    )


def _brevity_feature(n_sentences: np.ndarray) -> np.ndarray:
    """Return a feature that decreases with sentence count and is 0 at `_SHORT_TEXT_SENTENCES` or more."""
    return np.log(_SHORT_TEXT_SENTENCES / n_sentences.clip(1, _SHORT_TEXT_SENTENCES))


def _group_by_text(
    values: pa.Array, text_idx: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group values into one list per text. The values must be sorted by `text_idx`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(n_texts + 1)).astype(np.int32), values
    )
