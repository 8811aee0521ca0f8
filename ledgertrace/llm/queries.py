"""The corpus operators over a folder of tables, with their production parameters.

Each query takes (spark, tables) and reads ``<tables>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertrace.llm.decontamination import find_leaks
from ledgertrace.llm.language import identify_language, train_language
from ledgertrace.llm.near_duplicates import near_duplicate_groups
from ledgertrace.llm.packing import pack_documents
from ledgertrace.llm.passages import remove_repeated_passages
from ledgertrace.llm.permutation_search import nearest_vectors
from ledgertrace.llm.sampling import held_out, sampled_texts
from ledgertrace.llm.token_counts import count_tokens
from ledgertrace.llm.token_files import token_index, write_token_files
from ledgertrace.llm.toxicity import MOST_PER_CLASS, score_toxicity, train_toxicity
from ledgertrace.llm.vector_codes import codebooks_digest, encode_vectors
from ledgertrace.llm.vectors import near_vector_groups
from ledgertrace.session import materialize, work_dir


def tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = pack_documents(table(spark, tables, "documents"), tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, and its worst sentence."""
    docs = table(spark, tables, "documents")
    model = train_toxicity(sampled_texts(docs, table(spark, tables, "labels"), "toxic", MOST_PER_CLASS))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "worst_start", "worst_end", "worst_score"
    )


def unigram_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    return count_tokens(table(spark, tables, "documents"), tokenizer("piece_bpe_32k.model"))


def stored_token_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files and tell where each document lies in them."""
    folder = work_dir(spark, "token-files")
    write_token_files(table(spark, tables, "documents"), folder, tokenizer("word_bpe_49k.json"))
    return token_index(spark, folder)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document by its text."""
    docs = table(spark, tables, "documents")
    model = train_language(docs.where(~held_out()))
    return identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document lies in passages of 200 bytes or more that also occur elsewhere."""
    cut = remove_repeated_passages(table(spark, tables, "documents"), 200)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The links and the group of each embedding among those of its label."""
    return near_vector_groups(table(spark, tables, "embeddings"))


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, exact or edited, with the passage."""
    return find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of one in 20 embeddings."""
    return nearest_vectors(table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """A code of four bytes for each embedding, and how far it is from the embedding, also in total by label."""
    codes, books = encode_vectors(table(spark, tables, "embeddings"))
    by_label = materialize(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    code = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    together = codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return together.select("vec_id", code.alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
