"""Toxic documents and sentences, learned from document labels alone.

A document is toxic if at least one of its sentences is (multiple-instance learning).  A sentence has
the probability of a logistic model over its telling words, and a document the noisy-or of its
sentences: one minus the product of their chances of being harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.llm.encoding import grouped, text_buffers
from ledgertrace.llm.sampling import sample_per_class
from ledgertrace.llm.words import HASHED_BYTES, bare_spans, span_hashes

# A word is described by itself and by its first 4, 5 and 6 bytes, which inflected forms share.
PREFIXES = (4, 5, 6)
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?\n")] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature hash (sorted), the bias of a sentence that has any, and the base chance."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def _described(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes (one row per word), the document and sentence of each word, and sentence ends."""
    raw, at = text_buffers(texts)
    starts, ends = bare_spans(raw, at)
    kinds = [span_hashes(raw, starts, ends, fold_case=True)]
    for size in PREFIXES:
        part = span_hashes(raw, starts, np.minimum(starts + size, ends), fold_case=True) + np.uint64(size)
        kinds.append(np.where(ends - starts > size, part, np.uint64(0)))
    doc = np.searchsorted(at, starts, "right") - 1
    stops = np.union1d(np.flatnonzero(_SENTENCE_END[raw]) + 1, at)
    return np.stack(kinds, 1), doc, np.searchsorted(stops, starts, "right"), stops, at


def _known(features: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The index of each found hash among ``features``, or -1."""
    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
    return np.where(features[at] == found, at, -1)


def _fit(doc: np.ndarray, sentence: np.ndarray, feature: np.ndarray, labels: np.ndarray, count: int, steps: int, penalty: float) -> tuple[np.ndarray, float, float]:
    """Maximise the penalised likelihood of the labels under the noisy-or, by Adam steps."""
    _, instance = np.unique(np.stack([doc, sentence]), axis=1, return_inverse=True)
    instance = instance.ravel()
    of = np.zeros(instance.max(initial=-1) + 1, np.int64)
    of[instance] = doc
    theta = np.append(np.zeros(count), [-2.0, np.log(0.05)])
    moment, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        score = np.bincount(instance, theta[feature], len(of)) + theta[-2]
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        leak = np.exp(min(theta[-1], -1e-3))
        harmless = np.bincount(of, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels)) + np.log1p(-leak)
        toxic = np.maximum(-np.expm1(harmless), 1e-9)
        # d likelihood / d log(harmless): -1 for clean documents, odds of harmless for toxic ones.
        pull = np.where(labels, np.exp(harmless) / toxic, -1.0)
        by_instance = pull[of] * p
        gradient = np.concatenate([np.bincount(feature, by_instance[instance], count), [by_instance.sum(), (pull * leak / (1 - leak)).sum()]]) / len(labels)
        gradient[:count] -= penalty * theta[:count]
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta = theta + 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:count], float(theta[-2]), float(np.exp(min(theta[-1], -1e-3)))


# Documents of each class that a model learns from at the most, about.
MOST_PER_CLASS = 4000


def train_toxicity(labelled: DataFrame, most_per_class: int = MOST_PER_CLASS, vocabulary: int = 2000, steps: int = 300) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, text, toxic 0 or 1); rows with a null toxic are left out.

    At most about ``most_per_class`` documents of each class are used.  Executors count in how many
    of them each feature occurs; the ``vocabulary`` features that tell the classes apart best, and
    where they occur in the sample, are all that reaches the driver.  Without documents of both
    classes the model gives every text the share of toxic ones.
    """
    sample = sample_per_class(labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "text", "toxic"), "toxic", most_per_class)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), 0.0, float(toxic > 0))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            for first, last in grouped(batch["text"], HASHED_BYTES):
                features, doc, *_ = _described(batch["text"].slice(first, last - first))
                pairs = np.stack([np.repeat(doc, features.shape[1]).astype(np.uint64), features.ravel()], 1)
                pairs = np.unique(pairs[pairs[:, 1] > 0], axis=0)
                label = labels[first + pairs[:, 0].astype(np.int64)]
                found, where = np.unique(pairs[:, 1], return_inverse=True)
                yield pa.record_batch(
                    [pa.array(found.view(np.int64)), *(pa.array(np.bincount(where.ravel()[label == v], minlength=len(found))) for v in (1, 0))],
                    names=["feature", "toxic", "clean"],
                )

    counts = sample.select("text", "toxic").mapInArrow(present, "feature long, toxic long, clean long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where("t + c >= 4")
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    best = counts.select("feature", (F.abs(odds) * F.sqrt(F.col("t") + F.col("c"))).alias("tells")).orderBy(F.desc("tells"), "feature").limit(vocabulary)
    features = np.sort(np.array([r["feature"] for r in best.collect()], np.int64).view(np.uint64))
    if not len(features):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), 0.0, toxic / (toxic + clean))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in grouped(batch["text"], HASHED_BYTES):
                found, doc, sentence, *_ = _described(batch["text"].slice(first, last - first))
                index = _known(features, found)
                word, kind = np.nonzero(index >= 0)
                rows = np.unique(np.stack([doc[word], sentence[word], index[word, kind]], 1), axis=0)
                bounds = np.searchsorted(rows[:, 0], np.arange(last - first + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(rows[:, k].astype(np.int32))) for k in (1, 2)]
                yield pa.record_batch([batch["toxic"].slice(first, last - first).cast(pa.int32()), *lists], names=["toxic", "sentence", "feature"])

    bags = sample.select("text", "toxic").mapInArrow(occurrences, "toxic int, sentence array<int>, feature array<int>").toArrow()
    labels = bags["toxic"].to_numpy() == 1
    doc = np.repeat(np.arange(len(labels)), bags["feature"].combine_chunks().value_lengths().to_numpy())
    flat = [bags[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("sentence", "feature")]
    weights, bias, leak = _fit(doc, flat[0], flat[1], labels, len(features), steps, penalty=1e-4)
    return ToxicityModel(features, weights, bias, leak)


def toxicity_of(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """The score of each text, and the start, end and own score of its worst sentence (nan: none)."""
    found, doc, sentence, stops, at = _described(texts)
    index = _known(model.features, found)
    word, kind = np.nonzero(index >= 0)
    rows = np.unique(np.stack([sentence[word], index[word, kind], doc[word]], 1), axis=0)
    where, begins = np.unique(rows[:, 0], return_index=True)
    sums = np.add.reduceat(model.weights[rows[:, 1]], begins) if len(begins) else np.zeros(0)
    p = 1 / (1 + np.exp(-np.clip(sums + model.bias, -30, 30)))
    of = rows[begins, 2]
    harmless = (1 - model.leak) * np.exp(np.bincount(of, np.log1p(-np.minimum(p, 1 - 1e-9)), len(texts)))
    order = np.lexsort((where, -p, of))
    top = order[np.unique(of[order], return_index=True)[1]]
    worst = np.full((3, len(texts)), np.nan)
    worst[:, of[top]] = stops[where[top] - 1] - at[of[top]], stops[where[top]] - at[of[top]], p[top]
    return 1 - harmless, worst


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and the worst sentence of every text of ``docs`` (doc_id, text).

    ``score`` is the chance from 0 to 1 that the text is toxic.  ``worst_start`` and ``worst_end`` are
    the byte offsets of the sentence that is most likely toxic, with its own chance ``worst_score``;
    they are null where no sentence has a telling word, as in a null or empty text.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in grouped(batch["text"], HASHED_BYTES):
                scores, worst = toxicity_of(batch["text"].slice(first, last - first), model)
                start, end, of_sentence = (pa.array(w, from_pandas=True) for w in worst)
                yield pa.record_batch(
                    [batch["doc_id"].slice(first, last - first).cast(pa.int64()), pa.array(scores), start.cast(pa.int64()), end.cast(pa.int64()), of_sentence],
                    names=["doc_id", "score", "worst_start", "worst_end", "worst_score"],
                )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, worst_start long, worst_end long, worst_score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in grouped(batch["text"], HASHED_BYTES):
                part = batch.slice(first, last - first)
                yield part.filter(pa.array(toxicity_of(part["text"], model)[0] < threshold))

    return docs.mapInArrow(keep, docs.schema)
