"""Fast exact encoding of many texts with a ``tokenizers`` vocabulary file.

Most of a corpus is the same words again and again, while the tokenizer spends
its time per word.  Texts are therefore cut where the tokenizer itself always
splits (between a letter and a following ASCII non-letter, and before white
space that follows a printable character), each distinct piece is encoded once
and the ids are put back together.  The result equals encoding the whole text.
Tokens added to the vocabulary, like an end-of-text mark, are pieces of their own.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa

# Texts are worked on in groups of about this many bytes, which bounds the memory of a task.
GROUP_BYTES = 4_000_000
# With more distinct pieces in memory, those that weren't met again are forgotten.
REMEMBERED_PIECES = 500_000
# New pieces that are encoded in one call.
CALL_PIECES = 1000

_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = True
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_GRAPHIC = np.zeros(256, bool)
_GRAPHIC[0x21:0x7F] = True
_ASCII_OTHER = np.zeros(256, bool)
_ASCII_OTHER[:128] = ~_LETTER[:128]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` end to end and the offset of each text; a null text is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def grouped(texts: pa.Array, most: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with about ``most`` bytes each, one row at least."""
    _, at = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, last
        first = last


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each range, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class CorpusEncoder:
    """Encodes arrays of texts, remembering pieces it has met."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._remember([], np.zeros(0, self.id_type), np.zeros(0, np.int64))

    @property
    def id_type(self) -> type:
        """The smallest unsigned type that holds every id of the vocabulary."""
        return np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32

    def _added_spans(self, raw: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where added tokens stand within a text; where some overlap, the first and then the longest counts."""
        data, found = raw.tobytes(), []
        for token in self.added:
            start = data.find(token)
            while start >= 0:
                found.append((start, -len(token)))
                start = data.find(token, start + 1)
        last = 0
        for start, size in sorted(found):
            end = start - size
            if start >= last and end <= at[np.searchsorted(at, start, "right")]:
                yield start, end
                last = end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end (in ``id_type``) and the number of ids of each text."""
        raw, at = text_buffers(texts)
        n = len(raw)
        if not n:
            return np.zeros(0, self.id_type), np.zeros(len(texts), np.int64)
        cut = np.zeros(n, bool)
        before, here = raw[:-1], raw[1:]
        letter = _LETTER[before]
        # U+00C0 to U+00FF are letters but for the signs of multiplication and division.
        letter[1:] |= (raw[:-2] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
        cut[1:] = (letter & _ASCII_OTHER[here]) | (_GRAPHIC[before] & _SPACE[here])
        for start, end in self._added_spans(raw, at):
            cut[start:end] = False
            cut[start] = True
            cut[end : end + 1] = True
        cut[at[:-1][at[:-1] < n]] = True
        cuts = np.flatnonzero(cut)
        offsets = np.append(cuts, n).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(offsets), pa.py_buffer(raw)).dictionary_encode()
        numbers = self._numbers(pieces.dictionary.to_numpy(zero_copy_only=False))[pieces.indices.to_numpy()]
        per_piece = self.lengths[numbers]
        before_piece = np.append(0, np.cumsum(per_piece))
        per_text = np.diff(before_piece[np.searchsorted(cuts, at)])
        return self.ids[ragged(self.starts[numbers], per_piece)], per_text

    def _remember(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Begin a memory of ``pieces``, whose ``ids`` stand end to end."""
        # Looking up a piece that isn't known gives it the next number.
        self.known = defaultdict(count(len(pieces)).__next__, zip(pieces, range(len(pieces)), strict=True))
        self.ids, self.starts, self.lengths = ids, np.cumsum(lengths) - lengths, lengths
        self.met_again = np.zeros(len(pieces), bool)
        # How many pieces were taken over from the memory before.
        self.earlier = len(pieces)

    def _numbers(self, pieces: np.ndarray) -> np.ndarray:
        """The place in memory of each of the distinct ``pieces``; new ones are encoded."""
        if len(self.known) > REMEMBERED_PIECES:
            kept = self.met_again
            ids = self.ids[ragged(self.starts[kept], self.lengths[kept])]
            self._remember(list(compress(self.known, kept)), ids, self.lengths[kept])
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        new = numbers >= before
        self.met_again[numbers[~new]] = True
        ids, starts, lengths = self._encoded(pieces[new])
        self.starts = np.append(self.starts, starts + len(self.ids))
        self.ids = np.append(self.ids, ids)
        self.lengths = np.append(self.lengths, lengths)
        self.met_again = np.append(self.met_again, np.zeros(len(lengths), bool))
        return numbers

    def _encoded(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all ``pieces``, and where those of each start and how many they are.

        A space and letters are one word to the tokenizer, so many such pieces are encoded as one text and
        parted by word.  That takes half the time of encoding them one by one.
        """
        plain = np.fromiter((p[0] == " " and p[1:].isalpha() for p in pieces), bool, len(pieces))
        order = np.argsort(~plain, kind="stable")
        pieces, plain = pieces[order].tolist(), plain[order]
        ids, lengths = [np.zeros(0, self.id_type)], [np.zeros(0, np.int64)]
        for i in range(0, len(pieces), CALL_PIECES):
            part = pieces[i : i + CALL_PIECES]
            if plain[i + len(part) - 1]:
                text = self.tokenizer.encode("".join(part), add_special_tokens=False)
                sizes = np.bincount(np.array(text.word_ids, np.int64))
                if len(sizes) == len(part):
                    ids.append(np.array(text.ids, self.id_type))
                    lengths.append(sizes)
                    continue
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), self.id_type))
        size = np.concatenate(lengths)
        place = np.argsort(order)
        return np.concatenate(ids), (np.cumsum(size) - size)[place], size[place]


_encoders: dict[str, CorpusEncoder] = {}


def encoder(tokenizer_file: str) -> CorpusEncoder:
    """One encoder per file and worker process, kept between tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = CorpusEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
