"""Token counts under a unigram model, computed once per shared word prefix.

The distinct words of a group of documents are walked in sorted order, which visits the trie of
their characters depth first.  A stack holds the forward scores of the current path, so a prefix
that many words share is scored once; the count at a word's last node is its number of tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgertrace.llm.encoding import grouped, text_buffers
from ledgertrace.llm.words import word_spans

WORD_START = "▁"
# Distinct words whose counts a worker remembers between groups of documents.
REMEMBERED_WORDS = 1_000_000


class UnigramCounter:
    """Counts the tokens of words in their most probable segmentation.

    ``pieces`` are listed from common to rare.  As in word statistics, the probability of the piece
    of rank r is taken to be in proportion to 1 / (r + 2).  A character that no piece covers costs
    one token per UTF-8 byte, each less probable than any piece.  Of equally probable segmentations
    the one with fewer tokens counts.
    """

    def __init__(self, pieces: list[str]):
        total = math.log(sum(1 / (r + 2) for r in range(len(pieces))) or 1)
        self.scores = {p: -math.log(r + 2) - total for r, p in reversed(list(enumerate(pieces))) if p}
        self.longest = max(map(len, self.scores), default=1)
        self.unknown = -math.log(len(pieces) + 2) - total - 10.0
        self.known: dict[str, int] = {}

    def counts(self, words: list[str]) -> list[int]:
        """The number of tokens of each word; ``words`` are distinct."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._walk(sorted(w for w in words if w not in self.known))
        return [self.known[w] for w in words]

    def _walk(self, words: list[str]) -> None:
        scores, longest = self.scores, self.longest
        path = [(0.0, 0)]  # per depth: the best score and, negated, its number of tokens
        last = ""
        for word in words:
            text = WORD_START + word
            del path[len(commonprefix((last, text))) + 1 :]
            for end in range(len(path), len(text) + 1):
                size = len(text[end - 1].encode())
                score, tokens = path[end - 1]
                best = (score + size * self.unknown, tokens - size)
                for start in range(max(0, end - longest), end):
                    piece = scores.get(text[start:end])
                    if piece is not None:
                        score, tokens = path[start]
                        best = max(best, (score + piece, tokens - 1))
                path.append(best)
            self.known[word] = -path[-1][1]
            last = text


_counters: dict[str, UnigramCounter] = {}


def counter(model_file: str) -> UnigramCounter:
    """The counter over the normal pieces of a SentencePiece vocabulary file, kept per worker."""
    if model_file not in _counters:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        _counters[model_file] = UnigramCounter([model.id_to_piece(i) for i in ids])
    return _counters[model_file]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every text of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space.  A null or empty text has no words
    and no tokens.  Each row is counted on its own, repeated doc_ids too; there is no shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(model_file).counts
        for batch in batches:
            for first, last in grouped(batch["text"]):
                raw, at = text_buffers(batch["text"].slice(first, last - first))
                starts, ends = word_spans(raw, at)
                # Cut at word starts: each piece is a word and the white space after it.
                offsets = np.append(starts, len(raw)).astype(np.int32)
                words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw)).dictionary_encode()
                distinct = [w.rstrip(" \t\n\v\f\r") for w in words.dictionary.to_pylist()]
                of = dict.fromkeys(distinct)
                of = dict(zip(of, counts(list(of)), strict=True))
                each = np.fromiter((of[w] for w in distinct), np.int64, len(distinct))
                total = np.append(0, np.cumsum(each[words.indices.to_numpy()]) if len(starts) else [])
                bound = np.searchsorted(starts, at)
                yield pa.record_batch(
                    [batch["doc_id"].slice(first, last - first).cast(pa.int64()), pa.array(np.diff(bound), pa.int64()), pa.array(np.diff(total[bound]), pa.int64())],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
