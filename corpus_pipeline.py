"""Cleaning a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, tables), where ``docs`` has the columns of the documents table and
``tables`` is the folder of the tables.  Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertrace.llm.decontamination import without_leaks
from ledgertrace.llm.near_duplicates import near_duplicate_groups
from ledgertrace.llm.packing import pack_documents
from ledgertrace.llm.passages import remove_repeated_passages
from ledgertrace.llm.queries import table, tokenizer
from ledgertrace.llm.sampling import sampled_texts
from ledgertrace.llm.toxicity import MOST_PER_CLASS, train_toxicity, without_toxic
from ledgertrace.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that aren't toxic, by a model of the labelled ones."""
    labels = table(spark, tables, "labels")
    return without_toxic(docs, train_toxicity(sampled_texts(docs, labels, "toxic", MOST_PER_CLASS)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near copies."""
    copies = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(materialize(copies), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without passages of 200 bytes or more that occur more than once."""
    cut = remove_repeated_passages(docs, 200)
    # A cut may leave part of a character, which becomes U+FFFD and goes.
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    columns = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": left}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(left).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, table(spark, tables, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The tokens of all documents, packed into sequences of 1024."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next begins."""
    docs = table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables))
    return docs
