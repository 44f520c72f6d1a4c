"""URL verdicts against trying every rule on every URL."""

import itertools

from breachboard.llm.url_rules import EXAMPLE_RULES, judge_urls, rules_table


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in EXAMPLE_RULES
            if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_equals_trying_every_rule(spark):
    hosts = ["example.org", "WWW.Example.org", "notexample.org", "a.com", "com", "org", "x.net", "", "a..org", ".com"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?x=/es/", "/fr/#a", "/de/?q", "?/de/", "#/fr/", "/x\n/y"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "example.org/es/", "a://b.org/://c.com/de/", "http://a.com/de/", "x\n://É.org/"]
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(pages, rules_table(spark, EXAMPLE_RULES)).collect()
    assert len(got) == len(urls)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        k: plain_verdict(u) for k, u in enumerate(urls)
    }


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/de/")], "page_id long, url string")
    assert judge_urls(pages, rules_table(spark, [])).first().verdict == "allow"
    assert judge_urls(pages.limit(0), rules_table(spark, EXAMPLE_RULES)).count() == 0


def test_very_long_hosts(spark):
    """Hosts of 24,000 labels, which have as many suffixes."""
    hosts = [f"{'a.' * 24_000}{end}" for end in ("com", "example.org", "net")]
    pages = spark.createDataFrame([(k, f"http://{h}/de/") for k, h in enumerate(hosts)], "page_id long, url string")
    got = {r.page_id: r.rule for r in judge_urls(pages, rules_table(spark, EXAMPLE_RULES)).collect()}
    assert got == {0: "com/de/", 1: "org/", 2: None}
