"""Token ids of a corpus as Arrow files of equal-length sequences.

Each file is an Arrow IPC file with columns ``ids`` and ``mask`` as fixed-size lists, so a memory map
gives any sequence without copying or decoding.  ``doc_ids`` and ``doc_ends`` list the documents that
end in a sequence and where.  A file starts with a new document and is padded (mask false) to whole
sequences.  Files are numbered in ascending document order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgertrace.llm.encoding import encoder, grouped, ragged
from ledgertrace.session import materialize

# An Arrow file ends with this text; Spark's text writer adds it as the line end of a one-line file.
ARROW_END = "ARROW1"
# Sequences in one record batch.
BATCH_SEQUENCES = 256


def arrow_file(ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, sequence_tokens: int) -> bytes:
    """One file of the ids of whole documents; ``ends`` are their last positions plus one."""
    rows = -(-len(ids) // sequence_tokens)
    padded = np.zeros(rows * sequence_tokens, ids.dtype)
    padded[: len(ids)] = ids
    mask = np.arange(len(padded)) < len(ids)
    of = (ends - 1) // sequence_tokens
    bounds = pa.array(np.searchsorted(of, np.arange(rows + 1)), pa.int32())
    table = pa.table(
        {
            "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), sequence_tokens),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), sequence_tokens),
            "doc_ids": pa.ListArray.from_arrays(bounds, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(bounds, pa.array(ends - of * sequence_tokens, pa.int32())),
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
    return sink.getvalue().to_pybytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, sequence_tokens: int = 1024) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the files to the new folder ``folder``.

    Documents are ordered by doc_id over all files; a null doc_id comes first and equal ones are
    separate documents.  A null or empty text is the one ``end_id``.  An empty table gives no ids.
    Files go through Spark's committed writer to any file system that Spark can write.
    """

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for first, last in grouped(batch["text"]):
                ids, counts = encode(batch["text"].slice(first, last - first))
                ends = np.cumsum(counts + 1)
                flat = np.full(int(ends[-1]), end_id, ids.dtype)
                flat[ragged(ends - counts - 1, counts)] = ids
                content = arrow_file(flat, batch["doc_id"].slice(first, last - first).cast(pa.int64()), ends, sequence_tokens)
                yield pa.record_batch([pa.array([content.removesuffix(ARROW_END.encode())], pa.binary())], names=["content"])

    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(shuffles, "doc_id").sortWithinPartitions("doc_id")
    content = ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string"))
    content.write.option("maxRecordsPerFile", 1).option("lineSep", ARROW_END).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``write_token_files`` as rows: doc_id, file, position, n_tokens and ids.

    ``position`` is where the document starts in its file, and ids are little-endian unsigned 32-bit
    integers with the end id.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                reader = pa.ipc.open_file(content.as_buffer())
                if not reader.num_record_batches:
                    continue
                table = reader.read_all().combine_chunks()
                ids = table["ids"].chunk(0).flatten().to_numpy().astype("<u4")
                lists = table["doc_ends"].chunk(0)
                width = table.schema.field("ids").type.list_size
                ends = lists.flatten().to_numpy() + np.repeat(np.arange(len(lists)) * width, lists.value_lengths().to_numpy())
                starts = np.append(0, ends[:-1])
                bounds = pa.py_buffer(np.append(starts, ends[-1:]).astype(np.int32) * np.int32(4))
                yield pa.record_batch(
                    [table["doc_ids"].chunk(0).flatten(), pa.array([path.as_py()] * len(ends), pa.string()), pa.array(starts, pa.int64()), pa.array(ends - starts, pa.int64()), pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, bounds, pa.py_buffer(ids)])],
                    names=["doc_id", "file", "position", "n_tokens", "ids"],
                )

    content = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return content.mapInArrow(documents, "doc_id long, file string, position long, n_tokens long, ids binary")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document of the files lies in the corpus: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.  Only one sum per write task is gathered
    in one place to add up what lies before that task's files.
    """
    name = F.regexp_extract("file", r"part-(\d+)-[^/]*?-c(\d+)[^/]*$", 1).cast("int")
    chunk = F.regexp_extract("file", r"part-(\d+)-[^/]*?-c(\d+)[^/]*$", 2).cast("int")
    found = materialize(read_token_files(spark, folder).select("doc_id", name.alias("part"), chunk.alias("chunk"), "position", "n_tokens", F.crc32("ids").alias("ids_crc32")))

    def before(window) -> Column:
        return F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("before_part"))
    within = before(Window.partitionBy("part").orderBy("chunk", "position"))
    return found.withColumn("within", within).join(parts, "part").select("doc_id", (F.col("before_part") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
