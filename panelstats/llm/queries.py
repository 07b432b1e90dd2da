"""The corpus operators applied to the whole tables of a folder.

Every query takes (spark, folder of tables) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.decontamination import find_benchmark_passages
from panelstats.llm.fingerprints import likeness, mark_hashes, winnow, with_next_document
from panelstats.llm.hard_negatives import mine_hard_negatives
from panelstats.llm.jaccard_join import similar_documents
from panelstats.llm.language_model import score_corpus
from panelstats.llm.lexical_search import best_documents
from panelstats.llm.line_dedup import remove_repeated_passages
from panelstats.llm.packing import pack_sequences
from panelstats.llm.personal_data import KINDS, find_personal_data
from panelstats.llm.secret_scan import find_secrets
from panelstats.llm.token_files import read_token_files, write_token_files
from panelstats.llm.toxicity import ToxicityModel, score_documents, train, training_texts
from panelstats.llm.web_archive import read_records, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece with a checksum."""
    pieces = pack_sequences(
        _table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset",
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files in ascending id order and read back."""
    manifest = write_token_files(
        _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2
    )
    return read_token_files(manifest).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of ten words that a benchmark also has."""
    found = find_benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )
    n_hit = F.aggregate(
        "ranges", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"]
    )
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("ranges") > 0).alias("contaminated"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back through the index."""
    index = write_archives(_table(spark, folder, "pages"))
    return read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind and the places of all finds."""
    found = find_secrets(_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    def places(spans):
        return F.concat_ws(
            ",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
        )

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(places(F.filter("spans", lambda x: x["kind"] != "novel")), 256).alias(
            "base_sha256"
        ),
        places(F.col("spans")).alias("spans"),
        count("novel").alias("n_novel"),
    )


def _remainder(divisor: int):
    """The crc32 of a document's id, written as text, modulo ``divisor``."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % divisor


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """The classifier learnt from the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").where(_remainder(4) != 2)
    return train(*training_texts(_table(spark, folder, "documents"), labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of toxicity of every document; a quarter of the labels is held out."""
    scores = score_documents(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select(
        "doc_id",
        (_remainder(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version that ends as the next one begins.

    ``fingerprint`` is the SHA-256 of the marks' hashes in order, so equal texts agree.
    """
    documents = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    marked = documents.withColumn("marks", mark_hashes(winnow(F.col("text"))))
    paired = with_next_document(marked, ["text", "marks"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = paired.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        "marks",
        "next_marks",
        F.concat(
            F.substring("text", F.lit(1), n_chars - half),
            F.substring("next_text", F.lit(1), half),
        ).alias("edited"),
    ).withColumn("edited_marks", mark_hashes(winnow(F.col("edited"))))

    def digest(marks: str):
        return F.sha2(F.concat_ws(",", F.col(marks).cast("array<string>")), 256)

    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        digest("marks").alias("fingerprint"),
        digest("edited_marks").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document, on runs of five words."""
    return similar_documents(_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of whole lines that one with a smaller id holds too."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    cleaned = remove_repeated_passages(documents, holder_column="doc_id")
    return cleaned.select(
        "doc_id", "text",
        (F.col("n_chars") - F.char_length(F.coalesce("text", F.lit("")))).alias("removed_chars"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out of the training."""
    held_out = _remainder(7) == 2
    scores = score_corpus(_table(spark, folder, "documents"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score",
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Ten hard negatives per positive of every hundredth vector, in whole-number scores.

    Components are rounded down to 256ths. Every seventh vector counts to the next of ten labels,
    which stands for noise in the labels.
    """

    def whole(x):
        part = x.cast("double")
        finite = ~F.isnan(part) & (F.abs(part) < float("inf"))
        return F.when(finite, F.floor(part * 256).cast("double"))

    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", whole).alias("embedding"), moved.alias("label")
    )
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: pattern finds per kind and the places of all finds."""
    found = find_personal_data(_table(spark, folder, "documents"))
    by_pattern = F.filter("spans", lambda x: x["score"].isNull())

    def count(kind: str):
        return F.size(F.filter(by_pattern, lambda x: x["kind"] == kind)).cast("long")

    def places(spans):
        return F.concat_ws(
            ",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
        )

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(places(by_pattern), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(by_pattern)).cast("long").alias("n_by_model"),
    )


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
