"""Allowing and blocking URLs by rules on host suffixes and path prefixes.

Every URL is expanded into the expressions that a rule could have: each suffix
of its host with each prefix of its path. Expressions meet the rules in an
equi-join on the first digits of their digests, and the full digest confirms.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORT_DIGITS = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A verdict for a host and its subdomains where the path starts alike."""

    verdict: str
    host: str
    path: str


EXAMPLE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def rules_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Rules as a DataFrame with columns ``verdict``, ``host`` and ``path``."""
    return spark.createDataFrame(
        [tuple(r) for r in rules], "verdict string, host string, path string"
    )


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the path, lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of a URL, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and ``verdict``.

    The longest fitting rule decides; between rules of one length, the one
    with the longer host, then ``block``. URLs that no rule fits have a NULL
    rule and get the ``default`` verdict, as do NULL, empty and malformed URLs,
    whose host and path are empty. Rules with a NULL or an empty host never fit. Columns of
    ``pages`` stay, but for those with a name of the four new ones.

    Distinct URLs are judged once, so a URL on very many pages costs no more
    than another. Expansion uses only the numbers of labels that hosts of rules
    have, and the path lengths that occur in rules for the URL's own host. So it
    stays short however many rules there are and however long a host is.
    """
    known = rules.where("host <> '' and path is not null and verdict is not null")
    expression = F.concat("host", F.lit("\n"), "path")
    signed = known.select(
        F.sha2(expression, 256).alias("digest"),
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
    ).withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    lengths = known.groupBy("host").agg(F.collect_set(F.length("path")).alias("lengths"))
    hosts = lengths.withColumnRenamed("host", "suffix")

    url = F.col("judged_url")
    urls = pages.select(F.col(url_column).alias("judged_url")).distinct().select(
        "judged_url", url_host(url).alias("host"), url_path(url).alias("path")
    )
    labels = F.size(F.split("host", r"\.", -1))
    wanted = sorted(row["labels"] for row in known.select(labels.alias("labels")).distinct().collect())
    suffixes = F.array_compact(
        F.array(*(F.when(labels >= n, F.substring_index("host", ".", -n)) for n in wanted)).cast("array<string>")
    )
    fitting = (
        urls.select("judged_url", "path", F.explode(suffixes).alias("suffix"))
        .join(hosts, "suffix")
        .select("judged_url", "path", "suffix", F.explode("lengths").alias("length"))
        .where(F.length("path") >= F.col("length"))
        .select(
            "judged_url",
            F.sha2(
                F.concat("suffix", F.lit("\n"), F.col("path").substr(F.lit(1), F.col("length"))), 256
            ).alias("seen"),
        )
        .withColumn("short", F.substring("seen", 1, SHORT_DIGITS))
        .join(signed, "short")
        .where("seen = digest")
    )
    decided = fitting.groupBy("judged_url").agg(
        F.max(
            F.struct(
                F.length("rule").alias("size"),
                "host_length",
                (F.col("verdict") == "block").alias("blocks"),
                "rule",
                "verdict",
            )
        ).alias("best")
    )
    verdicts = decided.select("judged_url", F.col("best.rule").alias("rule"), "best.verdict")
    page_url = F.col("page." + url_column)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (
        pages.alias("page")
        .join(verdicts.alias("found"), page_url == F.col("found.judged_url"), "left")
        .select(
            *(F.col(f"page.`{c}`") for c in kept),
            url_host(page_url).alias("host"),
            url_path(page_url).alias("path"),
            F.col("found.rule"),
            F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
        )
    )
