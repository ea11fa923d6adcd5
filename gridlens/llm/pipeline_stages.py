"""Stages of the corpus pipeline: each applies one operator's decisions to the documents it is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import jaccard_join, piece_sampling, quality_classifier, secret_scan, source_mix
from gridlens.llm.tables import sendable, stored


def _free(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all their labels, accepts."""
    weights = quality_classifier.fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_classifier.accepted(docs, weights)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of similar ones; a repeated row stays once.

    Rows that share an id but not their text are different documents. Rows
    without an id can't be told apart and all stay.
    """
    key = _free(docs, "key")
    named = docs.where("doc_id IS NOT NULL").withColumn(key, F.xxhash64("doc_id", "text"))
    found = jaccard_join.similar_documents(named.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    rows = named.groupBy(key, "doc_id").agg(F.count(F.lit(1)).alias("times")).join(found, key)
    first = rows.groupBy("component_id").agg(F.min(F.struct("doc_id", key))[key].alias(key)).select(key, F.lit(True).alias("first"))
    judged = stored(rows.join(first, key, "left").select(key, F.col("first").isNotNull().alias("first"), "times"), "judged")
    # Texts stay where they are: only keys are joined to them, and only repeated rows are brought together.
    once = named.join(sendable(judged.where("NOT first OR times > 1").select(key)), key, "left_anti")
    repeated = named.join(sendable(judged.where("first AND times > 1").select(key)), key, "left_semi").dropDuplicates([key])
    return once.union(repeated).select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` brought up to date."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the source mix takes it, from not at all to the limit on repeats."""
    taken = source_mix.mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies")
    same = docs["doc_id"].eqNullSafe(taken["_id"]) & docs["source"].eqNullSafe(taken["_source"])
    turn = _free(docs, "turn")
    repeats = F.explode(F.sequence(F.lit(1), taken["copies"])).alias(turn)
    return docs.join(taken, same).select(*[docs[c] for c in docs.columns], repeats).drop(turn)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled pieces of every document."""
    return piece_sampling.encode_documents(docs, piece_sampling.model_file())
