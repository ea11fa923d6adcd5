"""From raw documents to a token-ready training mix, in stages that each read what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import pipeline_stages
from gridlens.llm.tables import read_documents, stored

#: Each function takes (spark, docs, folder); all but the last return the columns of ``docs``.
STAGES = [
    ("drop low quality", pipeline_stages.drop_low_quality),
    ("drop near duplicates", pipeline_stages.drop_near_duplicates),
    ("redact secrets", pipeline_stages.redact_secrets),
    ("mix sources", pipeline_stages.mix_to_targets),
    ("encode", pipeline_stages.encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``; each result is stored before the next stage reads it."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
