"""Removing passages that occur more than once in a corpus, byte for byte.

A string of ``length`` bytes is repeated if it also starts anywhere else, in the same text or another.
Comparing all suffixes of a corpus in one place isn't possible, so each string is sent to where its equals
are: it is keyed by the smallest hash among its 32-byte windows (its anchor), which equal strings share.
Neighbouring strings mostly have the same anchor and travel as one run.  Runs whose anchor is unique hold
nothing repeated, runs with an exact copy are repeated whole, and different runs with a common anchor are
compared by ``repeated_starts``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.llm.encoding import grouped, ragged, text_buffers
from ledgertrace.llm.repeats import repeated_starts
from ledgertrace.llm.words import HASHED_BYTES, span_hashes
from ledgertrace.session import materialize

ANCHOR = 32
# Different runs of one anchor that a single task compares; those of more common anchors are parted first.
BLOCK_RUNS = 1000
# Bytes that are compared at a time.
BLOCK_BYTES = 150_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, from two running minima over blocks."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(raw: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text, first byte, bytes up to the last string's end, anchor, content, and
    how far into the run the anchor is."""
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    places = np.arange(len(raw) - ANCHOR + 1)
    hashes = span_hashes(raw, places, places + ANCHOR)
    # The place breaks ties: of equal windows the first counts, wherever the string lies.
    lowest = sliding_minimum((hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64), length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)
    text = np.searchsorted(at, np.arange(len(lowest)), "right") - 1
    whole = np.arange(len(lowest)) + length <= at[text + 1]
    starts = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])))
    ends = np.append(starts[1:], len(lowest)) + length - 1
    keep = whole[starts]
    starts, ends = starts[keep], ends[keep]
    anchors = lowest[starts].astype(np.int64)
    return text[starts], starts - at[text[starts]], ends - starts, hashes[anchors].view(np.int64), span_hashes(raw, starts, ends).view(np.int64), anchors - starts


def _by_group(rows: DataFrame, group: str, length: int) -> DataFrame:
    """Compare the ``piece``s of each group: key and the spans (start, length) of repeated strings.

    Rows have key, start, piece and the group; equal pieces are expected once.
    """

    def compared(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        raw, at = text_buffers(table["piece"].chunk(0).cast(pa.large_binary()).view(pa.large_string()))
        repeated = np.append(repeated_starts(raw, at, length), False)
        edges = np.flatnonzero(np.diff(np.append(0, repeated.astype(np.int8))))
        first, after = edges[::2], edges[1::2]
        # A string's last ``length - 1`` bytes start nothing, so that no span runs on into the next piece.
        of = np.searchsorted(at, first, "right") - 1
        start = table["start"].to_numpy()[of] + first - at[of]
        return pa.record_batch([table["key"].combine_chunks().take(pa.array(of)), pa.array(start), pa.array(after - first + length - 1)], names=["key", "start", "length"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            groups = batch[group].to_numpy()
            bounds = np.append(np.flatnonzero(np.append(True, groups[1:] != groups[:-1])), len(groups))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if size > BLOCK_BYTES and held[-1][group][-1].as_py() != groups[a]:
                    yield compared(held)
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size += held[-1]["piece"].nbytes
        if held:
            yield compared(held)

    ordered = rows.select("key", "start", "piece", group).repartition(group).sortWithinPartitions(group)
    return ordered.mapInArrow(compare, "key long, start long, length long")


def _common(rows: DataFrame, key: str) -> DataFrame:
    return rows.join(materialize(rows.groupBy(key).agg(F.count(F.lit(1)).alias("runs")).where("runs > 1")), key)


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Where strings of ``length`` bytes lie that also start elsewhere: key, start, length; spans may overlap.

    ``docs`` has key (a long) and text.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in grouped(batch["text"], HASHED_BYTES):
                raw, at = text_buffers(batch["text"].slice(first, last - first))
                keys = batch["key"].slice(first, last - first)
                # A text longer than that is alone; each part of it holds the strings that start there, whole.
                for begin in range(0, max(1, len(raw)), HASHED_BYTES) if len(at) == 2 else (0,):
                    part = raw[begin : begin + HASHED_BYTES + length - 1] if len(at) == 2 else raw
                    text, start, *rest = anchored_runs(part, np.minimum(at, len(part)), length)
                    yield pa.record_batch([keys.take(pa.array(text)), pa.array(start + begin), *map(pa.array, rest)], names=["key", "start", "length", "anchor", "content", "depth"])

    found = materialize(docs.select("key", "text").mapInArrow(runs, "key long, start long, length long, anchor long, content long, depth long"))
    shared = materialize(_common(found, "anchor").drop("runs"))
    contents = materialize(shared.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "length", "depth")).alias("one")))
    copied = shared.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select("key", "start", "length")

    # One of each content stands for its copies.
    different = materialize(_common(contents, "anchor").select("anchor", "runs", "one.*"))
    places = different.groupBy("key").agg(F.collect_list(F.struct("anchor", "runs", "start", "length", "depth")).alias("places"))
    # The piece is cut out before places become rows, which would copy the text to each.
    piece = "substring(cast(text as binary), cast(p.start + 1 as int), cast(p.length as int))"
    place = f"transform(places, p -> struct(p.anchor, p.runs, p.start, p.length, p.depth, {piece} as piece))"
    pieces = materialize(docs.join(places, "key").select("key", F.inline(F.expr(place))))
    compared = _by_group(pieces.where(F.col("runs") <= BLOCK_RUNS), "anchor", length)

    # Of an anchor with very many contents, strings are told apart 16 at a time by the bytes that all 16 have,
    # in steps from the anchor, and where that leaves different contents together, one by one.
    def parted(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw, at = text_buffers(batch["piece"].cast(pa.large_binary()).view(pa.large_string()))
                strings = np.maximum(0, np.diff(at) - length + 1)
                of = np.repeat(np.arange(len(strings)), strings)
                begin = ragged(np.zeros(len(strings), np.int64), strings)
                depth = batch["depth"].to_numpy()[of] - begin
                first = np.flatnonzero(np.append(True, (np.diff(of) != 0) | (np.diff(depth // width) != 0))[: len(of)])
                inside = np.diff(np.append(first, len(of)))
                of, begin, depth = of[first], begin[first], depth[first]
                start = at[of] + begin
                shared = start + depth % width
                core = span_hashes(raw, shared, shared + length - width + 1) + (depth // width).astype(np.uint64)
                content = span_hashes(raw, start, start + inside + length - 1)
                size = inside + length - 1
                bounds = pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int32))
                pieces = pa.BinaryArray.from_buffers(pa.binary(), len(of), [None, bounds, pa.py_buffer(raw[ragged(start, size)])])
                numbers = (batch["start"].to_numpy()[of] + begin, size, core.view(np.int64), content.view(np.int64), depth)
                yield pa.record_batch([batch["key"].take(pa.array(of)), *map(pa.array, numbers), pieces], names=["key", "start", "length", "core", "content", "depth", "piece"])

        return part

    spans = copied.unionByName(compared)
    many = pieces.where(F.col("runs") > BLOCK_RUNS).select("key", "start", "depth", "piece")
    for width in (16, 1):
        parts = materialize(_common(materialize(many.mapInArrow(parted(width), "key long, start long, length long, core long, content long, depth long, piece binary")), "core"))
        contents = materialize(parts.groupBy("core", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "depth", "piece")).alias("one")))
        spans = spans.unionByName(parts.join(contents.where("copies > 1").select("core", "content"), ["core", "content"], "left_semi").select("key", "start", "length"))
        many = _common(contents, "core").select("one.*")
    return spans


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte that lies in a repeated string of ``length`` bytes out of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, n_bytes, kept (the remaining bytes, end to end), removed (the cut
    spans, start and length, in ascending order) and row, a struct of all columns of ``docs`` but the text.  All copies of a passage go; strings are judged on the
    input.  A null text is empty, and texts shorter than ``length`` stay whole.  Rows that repeat each other
    are documents of their own, so they are copies.  Cuts may fall within a UTF-8 character.
    """
    row = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("key"), row.alias("row"))
    spans = repeated_spans(texts, length).groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, found in zip(batch["text"].cast(pa.binary()), batch["spans"], strict=True):
                text = text.as_py()
                gone = np.zeros(len(text) + 2, np.int32)
                if found.is_valid:
                    spans = found.values
                    np.add.at(gone, spans.field("start").to_numpy() + 1, 1)
                    np.add.at(gone, spans.field("start").to_numpy() + spans.field("length").to_numpy() + 1, -1)
                covered = np.cumsum(gone, out=gone) > 0
                edges = np.flatnonzero(covered[1:] != covered[:-1])
                removed.append([{"start": int(a), "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                kept.append(np.frombuffer(text, np.uint8)[~covered[1:-1]].tobytes())
            yield pa.record_batch(
                [pa.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]], pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))), batch["row"]],
                names=["n_bytes", "kept", "removed", "row"],
            )

    together = texts.join(materialize(spans), "key", "left").select("text", "spans", "row")
    out = together.mapInArrow(cut, f"n_bytes long, kept binary, removed array<struct<start:long,length:long>>, row {texts.schema['row'].dataType.simpleString()}")
    return out.select("row.doc_id", "n_bytes", "kept", "removed", "row")
