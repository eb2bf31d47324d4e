"""From raw documents to training sequences, in stages that each read what the one before kept.

Every stage takes the session, the documents so far and the folder of the other tables.
All but the last return documents with their columns, whatever else those are named.
Empty tables give empty tables, and no text is too long for a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decontamination import benchmark_matches, without_matches
from sluice.llm.jaccard_join import near_duplicate_classes
from sluice.llm.packing import pack_documents
from sluice.llm.quality import fit_quality, labelled_documents, score_quality
from sluice.llm.queries import KEEP_FROM
from sluice.llm.repeated_lines import drop_repeated_lines
from sluice.sinks.work import stored



def _free_name(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores added as make it differ from every column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; null and empty texts are scored like others."""
    model, score = fit_quality(labelled_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))), _free_name(docs, "score")
    return score_quality(docs, model, score_col=score).where(F.col(score) >= KEEP_FROM).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line runs that an earlier place has, and documents of which nothing is left.

    Null and empty texts stay.  A column ``n_chars`` follows the new text.
    """
    removed = _free_name(docs, "removed")
    left = drop_repeated_lines(docs, removed_col=removed).where(F.expr(f"{removed} = 0 or text rlike '\\\\S'"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key of id and text, as ids can be missing or repeated; also return its name."""
    row = _free_name(docs, "row_key")
    return docs.withColumn(row, F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull())), row


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each near-duplicate class, one without an id only if none has any.

    Of rows with the same id and text one stays.  Null and empty texts resemble nothing.
    """
    keyed, row = _keyed(docs)
    classes = near_duplicate_classes(keyed, id_col=row).select(F.col("doc_id").alias(row), F.col("component_id").alias("class")).distinct()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = keyed.select(row, "doc_id").join(classes, row).groupBy("class").agg(F.min(rank)[row].alias(row))
    return keyed.join(first.select(row), row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item; null and empty texts hold none."""
    keyed, row = _keyed(docs)
    matches = benchmark_matches(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=row)
    return without_matches(keyed, matches, id_col=row).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence; a null text counts as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of ``sf_dir``, each result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
