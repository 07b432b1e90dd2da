"""Turns a folder of documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, documents, folder of tables) and returns
the documents it keeps, with all their columns; the last returns pieces of token sequences.
``run`` writes what every stage returns to the shared folder before the next one reads it, so a
lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.decontamination import remove_contaminated
from panelstats.llm.jaccard_join import keep_one_of_each_class, similar_documents
from panelstats.llm.line_dedup import remove_repeated_passages
from panelstats.llm.packing import pack_sequences
from panelstats.llm.queries import tokenizer_file
from panelstats.llm.toxicity import remove_toxic, train, training_texts
from panelstats.session import join_small, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learnt from ``labels`` doesn't take for toxic.

    Null and empty texts stay. Without labels of both kinds, also in an empty table, all stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return remove_toxic(docs, train(*training_texts(docs, labels)))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that one unlike them holds.

    Near duplicates keep what they share and lose the same passages to others, so they are still
    alike when all but one of them are removed. Null and empty texts stay as they are. A column
    ``n_chars``, if there is one, follows the shorter texts.
    """
    classes = similar_documents(docs).groupBy("doc_id").agg(F.min("class_id").alias("_class_id"))
    classes = materialize(classes, "classes")
    held = materialize(join_small(docs, classes, "doc_id", "left", 500_000), "classified")
    cleaned = remove_repeated_passages(held, holder_column="_class_id")
    cleaned = cleaned.select(*docs.columns)
    if "n_chars" in docs.columns:
        n_chars = F.coalesce(F.char_length("text").cast("long"), "n_chars")
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates and every other document.

    Null and empty texts are like no other and stay."""
    return keep_one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of ``benchmark``; all, if that table is empty.

    Null and empty texts have no passages and stay."""
    return remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as pieces of sequences of 2048 tokens.

    A null or empty text is its end token alone. Without documents there are no pieces."""
    return pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
