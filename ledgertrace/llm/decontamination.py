"""Training documents that hold benchmark items, exact or edited.

All word triples of the items are looked up in the documents.  Where one occurs and enough of the item's words
are near, the words around it are aligned with the item (Smith-Waterman), so that changed, missing and added
words lower the score but don't hide the copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.llm.encoding import grouped, ragged, text_buffers
from ledgertrace.llm.words import HASHED_BYTES, bare_spans, mixed, span_hashes

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
# Benchmark items that are looked up in one pass over the documents, and the characters they have together unless
# a single item has more; this bounds what tasks get sent.
BLOCK_ITEMS = 20_000
BLOCK_CHARACTERS = 10_000_000
# Passages are aligned together up to this many words, which bounds the memory of a task.
ALIGNED_WORDS = 2_000_000
LEAKS_SCHEMA = "doc_id long, item_id long, score double, start long, end long"


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Hashes, starts and ends of all words, and the bounds of each text's words.

    Neither case (A-Z) nor punctuation around a word counts.
    """
    raw, at = text_buffers(texts)
    if not len(raw):
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, np.zeros_like(at), at
    starts, ends = bare_spans(raw, at)
    return span_hashes(raw, starts, ends, fold_case=True), starts, ends, np.searchsorted(starts, at), at


def _seeds(words: np.ndarray) -> np.ndarray:
    """A hash for each ``SEED_WORDS`` words in a row."""
    out = np.zeros(max(0, len(words) - SEED_WORDS + 1), np.uint64)
    for k in range(SEED_WORDS):
        out = mixed(out + words[k : k + len(out)])
    return out


@dataclass(frozen=True)
class Items:
    """Benchmark items as word hashes, and the seeds (sorted) with the item and place of each."""

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def indexed(ids: np.ndarray, texts: pa.Array) -> Items:
    """Items with all their seeds.

    None is left out for being common: at a third of changed words a copy may have a single seed left, and that
    can be any.
    """
    words, _, _, bounds, _ = _words(texts)
    count = np.maximum(0, np.diff(bounds) - SEED_WORDS + 1)
    at, item = ragged(bounds[:-1], count), np.repeat(np.arange(len(ids)), count)
    seeds = _seeds(words)[at]
    order = np.argsort(seeds, kind="stable")
    return Items(ids, words, bounds, seeds[order], item[order], (at - bounds[item])[order])


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best local alignment of each item with its passage, as a share of a perfect one, and where it ends."""
    width = max(map(len, passages), default=0)
    text = np.zeros((len(items), width), np.uint64)
    inside = np.zeros((len(items), width), bool)
    for row, passage in enumerate(passages):
        text[row, : len(passage)] = passage
        inside[row, : len(passage)] = True
    lengths = np.array([len(x) for x in items])
    slope = GAP * np.arange(width)
    score = np.zeros((len(items), width), np.int64)
    best, end = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    for step in range(max(lengths, default=0)):
        on = np.flatnonzero(lengths > step)
        word = np.array([items[i][step] for i in on], np.uint64)
        gain = np.where((text[on] == word[:, None]) & inside[on], MATCH, MISMATCH)
        diagonal = np.hstack([np.zeros((len(on), 1), np.int64), score[on, :-1]]) + gain
        reached = np.maximum(np.maximum(diagonal, score[on] + GAP), 0)
        # Skipped words of the passage: the best earlier score less a gap for each.
        score[on] = np.maximum.accumulate(reached - slope, axis=1) + slope
        top = score[on].argmax(1)
        high = score[on, top]
        better = high > best[on]
        best[on[better]], end[on[better]] = high[better], top[better]
    return best / np.maximum(1, MATCH * lengths), end


def leaks_in(texts: pa.Array, items: Items, least_score: float) -> tuple[np.ndarray, ...]:
    """The best passage of each text for each item that it holds: text, item, score, start and end."""
    found, starts, ends, bounds, at = _words(texts)
    seeds = _seeds(found)
    low = np.searchsorted(items.seeds, seeds)
    hits = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == seeds) if len(items.seeds) else np.zeros(0, np.int64)
    count = np.searchsorted(items.seeds, seeds[hits], "right") - low[hits]
    seed, word = ragged(low[hits], count), np.repeat(hits, count)
    text = np.searchsorted(bounds, word, "right") - 1
    item = items.item[seed]
    length = np.diff(items.bounds)[item]
    # Seeds of one copy agree on where the item would begin, give or take edits.
    begin = word - items.place[seed]
    order = np.lexsort((begin, item, text))
    new = np.append(True, (np.diff(text[order]) != 0) | (np.diff(item[order]) != 0) | (np.diff(begin[order]) > length[order][1:] // 2))[: len(order)]
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(order)) - 1 if len(heads) else heads
    slack = length[order[heads]] // 2 + 2
    from_word = np.maximum(bounds[text[order[heads]]], begin[order[heads]] - slack)
    to_word = np.minimum(bounds[text[order[heads]] + 1], begin[order[tails]] + length[order[heads]] + slack)
    of_text, of_item = text[order[heads]], item[order[heads]]
    scores, last_word = np.zeros(len(heads)), np.zeros(len(heads), np.int64)
    own = [items.words[items.bounds[i] : items.bounds[i + 1]] for i in of_item]
    # The score is at most the share of the item's words that the passage has.
    likely = np.array([r for r in range(len(heads)) if np.isin(own[r], found[from_word[r] : to_word[r]]).mean() >= least_score], np.int64)
    likely = likely[np.argsort((from_word - to_word)[likely], kind="stable")]
    while len(likely):
        rows = likely[: max(1, min(500, ALIGNED_WORDS // int(to_word[likely[0]] - from_word[likely[0]])))]
        scores[rows], last_word[rows] = alignment_scores([own[r] for r in rows], [found[from_word[r] : to_word[r]] for r in rows])
        likely = likely[len(rows) :]
    best = np.lexsort((-scores, of_item, of_text))
    best = best[np.append(True, (np.diff(of_text[best]) != 0) | (np.diff(of_item[best]) != 0))[: len(best)]]
    best = best[scores[best] >= least_score]
    base = at[of_text[best]]
    return of_text[best], of_item[best], scores[best], starts[from_word[best]] - base, ends[from_word[best] + last_word[best]] - base


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size."""
    rows = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator()
    ids, texts, size = [], [], 0
    for row in rows:
        if texts and (len(texts) == BLOCK_ITEMS or size + len(row["text"]) > BLOCK_CHARACTERS):
            yield indexed(np.array(ids), pa.array(texts))
            ids, texts, size = [], [], 0
        ids.append(-1 if row["item_id"] is None else row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
    if texts:
        yield indexed(np.array(ids), pa.array(texts))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Which documents hold which benchmark items: doc_id, item_id, score, start, end.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``score`` is the alignment's share of a
    perfect one, ``least_score`` or more; ``start`` and ``end`` are the byte offsets of the passage that was
    aligned.  A document has one row per item, for its best passage.  Null and empty texts hold nothing,
    items of fewer than three words can't be told from chance and are left out, and repeated rows are
    handled each on its own.  A null item_id is reported as -1.

    Documents are only read, never shuffled: each block of items is sent to the tasks.
    """
    found = docs.sparkSession.createDataFrame([], LEAKS_SCHEMA)
    for items in _blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, last in grouped(batch["text"], HASHED_BYTES):
                    text, item, score, start, end = leaks_in(batch["text"].slice(first, last - first), items, least_score)
                    ids = batch["doc_id"].slice(first, last - first).cast(pa.int64()).take(pa.array(text))
                    yield pa.record_batch([ids, *map(pa.array, (items.ids[item], score, start, end))], names=["doc_id", "item_id", "score", "start", "end"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, LEAKS_SCHEMA))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns; see ``find_leaks``."""
    clean = docs
    for items in _blocks(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, last in grouped(batch["text"], HASHED_BYTES):
                    part = batch.slice(first, last - first)
                    free = np.ones(len(part), bool)
                    free[leaks_in(part["text"], items, least_score)[0]] = False
                    yield part.filter(pa.array(free))

        clean = clean.mapInArrow(keep, docs.schema)
    return clean
