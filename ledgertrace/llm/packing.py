"""Packing tokenized documents into training sequences of equal length and balanced cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgertrace.llm.encoding import encoder, grouped, ragged

PACKED_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balanced_slots(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pack items of ``lengths`` (each at most ``capacity``) into as few sequences as hold them.

    Attention makes a piece of n tokens cost ``linear * n + quadratic * n * n``.  Items go, longest
    first, to the cheapest sequence that can still take them whole; when none can, the item is cut
    over the cheapest sequences with room.  Returns (item, start in item, length, sequence, offset).
    """
    count = -(-int(lengths.sum()) // capacity)
    cost, free = np.zeros(count), np.full(count, capacity)
    placed = []
    for item in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[item])
        while left:
            room = free >= left
            to = int(np.argmin(np.where(room if room.any() else free > 0, cost, np.inf)))
            size = min(left, int(free[to]))
            placed.append((int(item), start, size, to, capacity - int(free[to])))
            cost[to] += linear * size + quadratic * size * size
            free[to] -= size
            start, left = start + size, left - size
    return placed


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 1024, end_id: int = 0, linear: float = 1.0, quadratic: float = 1 / 1024
) -> DataFrame:
    """Cut and pack every document's token ids into sequences of at most ``sequence_tokens``.

    ``docs`` has doc_id and text; other columns are ignored.  A document is its ids followed by
    ``end_id``, so a null or empty text is that one id.  Whole multiples of the sequence length fill
    sequences of their own; what remains of each document is packed by ``balanced_slots``.  Documents
    are packed in groups of a few megabytes as they are read, with no shuffle, and each group leaves
    less than one sequence of padding.

    Returns one row per piece: doc_id, start (ids of the document before it), length, doc_tokens,
    sequence_id, offset in the sequence, and ids as little-endian unsigned 32-bit integers.  Equal
    doc_ids are separate documents.  An empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, last in grouped(batch["text"]):
                ids, counts = encode(batch["text"].slice(first, last - first))
                tokens = counts + 1
                ends = np.cumsum(tokens)
                flat = np.full(int(ends[-1]), end_id, "<u4")
                flat[ragged(ends - tokens, counts)] = ids
                whole = tokens // sequence_tokens
                doc = np.repeat(np.arange(len(tokens)), whole)
                start = ragged(np.zeros(len(whole), np.int64), whole) * sequence_tokens
                rest = np.array(balanced_slots(tokens % sequence_tokens, sequence_tokens, linear, quadratic), np.int64).reshape(-1, 5)
                doc = np.append(doc, rest[:, 0])
                start = np.append(start, rest[:, 1] + (whole * sequence_tokens)[rest[:, 0]])
                length = np.append(np.full(int(whole.sum()), sequence_tokens), rest[:, 2])
                number = np.append(np.arange(int(whole.sum())), rest[:, 3] + int(whole.sum()))
                offset = np.append(np.zeros(int(whole.sum()), np.int64), rest[:, 4])
                at = (ends - tokens)[doc] + start
                bounds = np.append(0, np.cumsum(length * 4)).astype(np.int32)
                pieces = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(flat[ragged(at, length)])])
                yield pa.record_batch(
                    [batch["doc_id"].slice(first, last - first).cast(pa.int64()).take(pa.array(doc)), *map(pa.array, (start, length, tokens[doc], sequence + number, offset)), pieces],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
                sequence += int(number.max()) + 1

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED_SCHEMA)
