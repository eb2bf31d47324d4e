"""The corpus operators applied to whole tables with production parameters.

Each function takes the session and the folder of the tables.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decontamination import benchmark_matches
from sluice.llm.fertility import vocabulary_quality
from sluice.llm.jaccard_join import near_duplicate_classes
from sluice.llm.language_id import page_languages
from sluice.llm.merkle import folded, leaf_digest, merkle_proofs, siblings
from sluice.llm.packing import pack_documents
from sluice.llm.personal_data import personal_data, span_digest
from sluice.llm.quality import fit_quality, held_out, labelled_documents, score_quality
from sluice.llm.repeated_bytes import drop_repeated_bytes
from sluice.llm.repeated_lines import drop_repeated_lines
from sluice.llm.secrets import find_secrets
from sluice.llm.vector_codes import compress_vectors
from sluice.llm.vector_search import build_index, search

KEEP_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokeniser_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the word rules and the vocabulary bands of their language."""
    return vocabulary_quality(_table(spark, folder, "documents"), labels=_table(spark, folder, "labels"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with the best matching passage."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(labelled_documents(docs, _table(spark, folder, "labels")))
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return span_digest(personal_data(_table(spark, folder, "documents")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document, by four-word shingles and 85 % similarity."""
    return near_duplicate_classes(_table(spark, folder, "documents"), words=4, percent=85)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and tokens that documents give away."""
    return find_secrets(_table(spark, folder, "documents"))


def languages_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each web page, with the documents as language samples."""
    return page_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    kept = drop_repeated_bytes(_table(spark, folder, "documents"), window=200, keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each piece of a document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), capacity=2048)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the three-line runs that an earlier place has."""
    return drop_repeated_lines(_table(spark, folder, "documents"), removed_col="n_removed_lines").select("doc_id", "n_removed_lines", "text")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove each document against the root of all, and show that half of them, stripped of their line ends, would be noticed."""
    docs = _table(spark, folder, "documents")
    leaf = leaf_digest("doc_id", "source", "lang", "n_chars", "text")
    stripped = leaf_digest("doc_id", "source", "lang", "n_chars", F.translate("text", "\n", ""))
    changed = F.when((F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n")), stripped)
    proven = merkle_proofs(docs.withColumn("changed", changed), leaf, "source", "doc_id", ["doc_id", "changed"])
    return proven.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
        folded(F.coalesce("row.changed", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte code of each vector, with its error and that of all vectors with the same label."""
    coded, codebooks = compress_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", ["vec_id", "label"])
    coded = coded.select("row.vec_id", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"), "error", F.col("row.label").alias("label"))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to each fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    found = search(build_index(vectors), vectors.where("vec_id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
