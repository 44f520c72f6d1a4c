"""From raw documents to training sequences, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read
again, so a stage can be repeated alone and a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachboard.llm.decontamination import find_benchmark_passages
from breachboard.llm.jobs import held_out, pseudonym_key
from breachboard.llm.packing import pack_documents
from breachboard.llm.pseudonyms import replace_personal_data
from breachboard.llm.simhash import keep_one_per_group
from breachboard.llm.toxicity import learn_toxicity, score_toxicity
from breachboard.sources.tables import scan_table
from breachboard.sources.workspace import new_location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = scan_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.where("score < 0.5").drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = find_benchmark_passages(docs, scan_table(spark, sf_dir, "benchmark"))
    return found.where("found.n_hit = 0").drop("found")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    hidden = replace_personal_data(docs, pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        location = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
