"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; all
but the last return the columns of ``docs``.  Null and empty texts, rows that repeat, further columns of any name and
tables without rows are all taken; each stage says what becomes of them.  ``run`` applies the stages to the
table ``documents``, and writes and rereads each result in the shared folder.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import decontaminate, language, lines, packing, simhash
from tabml.llm.texts import unused
from tabml.llm.tokens import tokenizer_file
from tabml.session import run_dir
from tabml.sources.tables import read_table


def set_aside(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs``, and all else in one column, where no name can clash."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))


def put_back(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from rows that were :func:`set_aside`, some of them ``changed``."""
    return found.select(*(changed.get(c, F.col("text") if c == "text" else F.col("rest")[c]).alias(c) for c in docs.columns))


#: Share of a document's words that its main language must have.
MAIN_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a main language: null texts, texts without letters, and mixtures in which no
    language has half of the words.

    Languages are learned from the column lang.  Without any labelled text nothing can be told, and every document stays.
    """
    langs, table = language.learn(docs)
    if not langs:
        return docs
    return put_back(language.identify(set_aside(docs), langs, table).where(F.col("score") >= MAIN_SHARE), docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line but for one word; every document stays.

    Null texts stay null, and texts of which nothing is left stay as empty ones.
    """
    found, length = lines.remove_repeated_lines(set_aside(docs)), {}
    if "n_chars" in docs.columns:
        length["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return put_back(found, docs, **length)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that of the smallest doc_id, of each group of near-duplicates.

    Texts without words, null ones too, are alike and form one group.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("content"))  # tells apart rows that share a doc_id
    found = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"), words=4, bits=4)
    kept = found.where("doc_id <=> component_id").select("doc_id.*").distinct().toDF("_doc", "_content")
    content = unused(docs, "_text")
    marked = docs.withColumn(content, F.xxhash64("text"))
    joined = marked.join(kept, marked.doc_id.eqNullSafe(kept._doc) & (marked[content] == kept._content), "left_semi")
    return joined.dropDuplicates(["doc_id", content]).select(*docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more of the words repeats benchmark passages; texts without words stay."""
    found = decontaminate.mark_contaminated(set_aside(docs), read_table(spark, tables_dir, "benchmark"), length=13, share=0.05)
    return put_back(found.where("not contaminated"), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, and where each lies in sequences of 1024 tokens.

    A null or empty text is one end token.
    """
    pieces = packing.cut_tokens(docs, tokenizer_file("byte_bpe_50k.json"), length=1024, keep=["doc_id"])
    groups = math.ceil((docs.count() + 1) / packing.GROUP_PIECES)
    return packing.pack(pieces, groups, by=["doc_id", "start"], capacity=1024)


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("benchmarks", clean_of_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed sequences of the table ``documents`` after all stages."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
