"""Toxicity: the grammar on made-up insults, and accuracy on held-out labels."""

from pyspark.sql import functions as F

from breachboard.llm.jobs import toxicity_scores
from breachboard.llm.toxicity import UNTRAINED, learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string"


def test_clauses_decide(spark):
    texts = {
        "You are an IDIOT!": True, "What a moron.": True, "I will kill you": True, "“Scum”": True,
        "She is not an idiot.": False, "They wrote that he is a loser": False, "Kill the process.": False,
        "Never hurt them": False, "idiotic idiom": False, "": False, "He was said to agree. Fine": False,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r.text: r.score >= 0.5 for r in score_toxicity(docs, UNTRAINED).collect()}
    assert got == texts


def test_held_out_accuracy(spark, data_dir):
    root = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r.toxic == 1]
    clean = [r for r in rows if r.toxic == 0]
    assert sum(r.predicted for r in toxic) >= 0.9 * len(toxic) > 50
    assert sum(r.predicted for r in clean) <= 0.005 * len(clean)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "scum"), (2, "x " * 10**6)], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0), (3, 5)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    assert model == UNTRAINED == learn_toxicity(docs.limit(0), labels.limit(0))
    got = score_toxicity(docs.withColumn("score", F.lit("old")), model).collect()
    assert len(got) == 4 and [r.score >= 0.5 for r in got if r.text == "scum"] == [True]
