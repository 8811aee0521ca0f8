"""The language of a text: first its family, then the languages of that family against each other.

Each decision is made by linear support vector machines over letter trigrams, one per pair of
families or of languages within a family, which vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.llm.encoding import grouped, text_buffers
from ledgertrace.llm.sampling import sample_per_class
from ledgertrace.llm.words import HASHED_BYTES, mixed

# Families of closely related written languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk", "ru", "uk", "be"],
}
UNKNOWN = "und"
DIMENSIONS = 4096
# Letters in lower case; every other ASCII character counts as a gap between words.
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)]


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language.split("-")[0] in members), language)


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """One row per text: the square roots of the shares of its hashed letter trigrams."""
    raw, at = text_buffers(texts)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    letters = _FOLD[raw]
    codes = letters.copy()
    codes[1:] += letters[:-1] << np.uint64(8)
    codes[2:] += letters[:-2] << np.uint64(16)
    slots = (mixed(codes) % np.uint64(DIMENSIONS)).astype(np.int64)
    for i in range(len(texts)):
        if at[i + 1] - at[i] > 2:
            out[i] = np.bincount(slots[at[i] + 2 : at[i + 1]], minlength=DIMENSIONS)
    return np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))


def fit_svm(x: np.ndarray, positive: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights and bias of a linear SVM with squared hinge loss, both classes weighing the same."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    sign = np.where(positive, 1.0, -1.0).astype(x.dtype)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    rate = 1 / (4 + penalty)  # rows have length sqrt(2), so the curvature is at most 4
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - x.dtype.type(rate) * (x.dtype.type(penalty) * ahead - 2 * (share * sign * slack) @ x)
        ahead = new + x.dtype.type(step / (step + 3)) * (new - w)
        w = new
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Pairs of classes with the weights of their machines; a positive margin is for the first."""

    languages: tuple[str, ...]
    machines: dict[tuple[str, str], np.ndarray]


def train_language(labelled: DataFrame, most_per_language: int = 1000) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a null lang or text are left out.

    At most about ``most_per_language`` documents of each language are used, which bounds what one
    task gets: each pair of classes is trained by a task of its own.
    """
    known = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    languages = tuple(sorted(r["lang"] for r in known.select("lang").distinct().collect()))
    families = sorted({family(x) for x in languages})
    problems = [("family:" + a, "family:" + b) for a, b in combinations(families, 2)]
    problems += [(a, b) for a, b in combinations(languages, 2) if family(a) == family(b)]
    if not problems:
        return LanguageModel(languages, {})
    spark = labelled.sparkSession
    sides = [(a, b, x, side) for a, b in problems for side, y in ((True, a), (False, b)) for x in languages if y in (x, "family:" + family(x))]
    sides = spark.createDataFrame(sides, "first string, second string, lang string, positive boolean")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        weights = fit_svm(trigram_shares(pa.array(rows["text"])), rows["positive"].to_numpy(bool))
        return pd.DataFrame({"first": rows["first"][:1], "second": rows["second"][:1], "weights": [weights]})

    sample = sample_per_class(known, "lang", most_per_language).select("lang", "text")
    fitted = sample.join(F.broadcast(sides), "lang").groupBy("first", "second").applyInPandas(fit, "first string, second string, weights array<double>")
    return LanguageModel(languages, {(r["first"], r["second"]): np.array(r["weights"]) for r in fitted.collect()})


def _vote(x: np.ndarray, classes: list[str], machines: dict[tuple[str, str], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The index of the class with most won pairs (ties: the larger sum of margins) and its confidence."""
    won = np.zeros((len(x), len(classes)))
    surest = np.full((len(x), len(classes)), np.inf)
    for (i, a), (j, b) in combinations(enumerate(classes), 2):
        w = machines[a, b]
        margin = x @ w[:-1] + w[-1]
        won[:, i] += (margin > 0) + np.tanh(margin) * 1e-3
        won[:, j] += (margin <= 0) - np.tanh(margin) * 1e-3
        surest[:, i] = np.minimum(surest[:, i], margin)
        surest[:, j] = np.minimum(surest[:, j], -margin)
    best = won.argmax(1)
    return best, 1 / (1 + np.exp(-4 * np.clip(surest[np.arange(len(x)), best], -9, 9)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every text of ``docs`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model has
    learned no language.
    """
    families = sorted({family(x) for x in model.languages})
    members = {f: [x for x in model.languages if family(x) == f] for f in families}

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in grouped(batch["text"], HASHED_BYTES):
                texts = batch["text"].slice(first, last - first)
                for start in range(0, len(texts), 1000):
                    part = texts.slice(start, 1000)
                    found = np.full(len(part), UNKNOWN, object)
                    score = np.zeros(len(part))
                    if model.languages:
                        x = trigram_shares(part)
                        of, sure = _vote(x, ["family:" + f for f in families], model.machines)
                        lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in part.to_pylist()])
                        for k, name in enumerate(families):
                            rows = np.flatnonzero((of == k) & lettered)
                            language, surer = _vote(x[rows], members[name], model.machines)
                            found[rows] = np.array(members[name], object)[language]
                            score[rows] = sure[rows] * surer
                    ids = batch["doc_id"].slice(first + start, len(part)).cast(pa.int64())
                    yield pa.record_batch([ids, pa.array(found, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
