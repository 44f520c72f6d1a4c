"""Named queries over stored text tables, each taking ``(spark, root)``.

``root`` is a folder holding the Parquet tables ``documents``, ``labels``,
``benchmark``, ``pages``, ``embeddings`` and ``conversations``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachboard.llm.chat import render_conversations
from breachboard.llm.collocations import mine_collocations
from breachboard.llm.decontamination import find_benchmark_passages, item_digest
from breachboard.llm.main_text import extract_main_text
from breachboard.llm.mixing import mix_sources
from breachboard.llm.packing import pack_documents
from breachboard.llm.pseudonyms import replace_personal_data
from breachboard.llm.resampling import draw_like_target
from breachboard.llm.simhash import near_duplicate_groups
from breachboard.llm.top_k import top_k_inner_products
from breachboard.llm.toxicity import learn_toxicity, score_toxicity
from breachboard.llm.url_rules import EXAMPLE_RULES, judge_urls, rules_table
from breachboard.sources.tables import scan_table

#: One label in this many is held out to measure a trained model.
FOLDS = 5
#: One vector in this many is a query.
QUERY_EVERY = 50
#: Embedding components are compared in steps of one part in this many.
STEPS = 256
NEIGHBOURS = 5
#: Session setting with the secret key for pseudonyms.
KEY_SETTING = "spark.breachboard.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key. Without one, a random key holds for the session:
    pseudonyms then link its documents, but not those of other runs."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, scan_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        item_digest(F.col("found.items")).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans",
    )


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal logged conversation as one training text."""
    return render_conversations(scan_table(spark, root, "conversations"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(scan_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the example rules allow or block the URL of every page."""
    pages = scan_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rules_table(spark, EXAMPLE_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces with their places in training sequences."""
    return pack_documents(scan_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned without the held-out labels."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text")
    labels = scan_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, learn_toxicity(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The most similar vectors to one in fifty, among all."""
    steps = F.transform("embedding", lambda x: F.floor(STEPS * x.cast("double")))
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vectors = scan_table(spark, root, "embeddings").where(finite).select(
        "vec_id", steps.alias("numbers")
    )
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return top_k_inner_products(vectors, queries, NEIGHBOURS)


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    docs = scan_table(spark, root, "documents")
    return replace_personal_data(docs, pseudonym_key(spark))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(scan_table(spark, root, "pages")).select(
        "page_id",
        "url",
        F.col("main_text").alias("text"),
        F.length("main_text").cast("long").alias("n_chars"),
    )


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stand together beyond chance."""
    return mine_collocations(scan_table(spark, root, "documents"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with ranks for the sample that resembles benchmark items."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text")
    return draw_like_target(docs, scan_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mix_sources(scan_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
