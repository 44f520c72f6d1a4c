"""Extracting the main text of web pages.

Where a marked article holds most of a page's text, the mark decides. Elsewhere, what a host repeats
on several pages is boilerplate: the word sequences of all pages of a host are
searched for long repeated runs, as with a suffix array, and only the runs that
are a page's own are kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachboard.llm.url_rules import url_host
from breachboard.sources.workspace import new_location

RUN_WORDS = 10
REPEATING_PAGES = 3

IN_MAIN, IN_ARTICLE = 1, 2
NEVER_TEXT = set(
    "aside button canvas dialog embed footer form head iframe math menu nav noscript object "
    "script select style svg template textarea title".split()
)
NEVER_TEXT_ROLES = set("alert banner complementary contentinfo dialog navigation search".split())
_PARTS = r"(?:[-_](?:area|articles?|bar|block|box|buttons?|container|form|icons?|inner|links?|list|posts?|section|wrapper))*"
_SURROUNDINGS = (
    r"(?:ads?|adverts?|advertisements?|advertising|sponsored|promo|promotion|banner|nav|navbar|navigation|menu"
    r"|breadcrumbs?|sidebar|footer|masthead|cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscribe"
    r"|subscription|signup|share|sharing|social|related|recommended|recommendations|comments?|repl(?:y|ies)|disqus"
    r"|widgets?|pager|pagination|login|search)"
)
#: Class names of surroundings inside an article: whole names only, as articles
#: also have sections about such things, like "related-work".
WITHIN = re.compile(_SURROUNDINGS + _PARTS)
#: Class names and ids of elements around an article, however they go on.
AROUND = re.compile(rf"(?:(?:site|page|main|top|global|bottom)[-_]?)?{_SURROUNDINGS}(?:[-_]\w+)*")
HEADER = re.compile(r"(?:(?:site|page|main|top|global)[-_]?)?header(?:[-_]\w+)*")
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
) | NEVER_TEXT
#: Elements that end with the next one of their kind or with their parent.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}}
SELF_ENDING |= dict.fromkeys(("td", "th"), {"td", "th"})
#: Elements that a new one doesn't end from within.
BARRIERS = BLOCKS - {"p", "li", "dt", "dd", "td", "th"}


class PageBlocks(HTMLParser):
    """The text blocks of a page, each with how it is marked.

    Marks add up IN_ARTICLE inside an article and IN_MAIN inside the main part. Text around
    articles (menus, notices, comments and so on) is left out.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int, bool]] = []
        #: Where elements of each name stand among the open ones.
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _state(self) -> tuple[int, bool]:
        return self._open[-1][1:] if self._open else (0, True)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((self._state()[0], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag in BLOCKS:
            self._end_elements(SELF_ENDING.get(tag, {"p"}), BARRIERS)
        if tag in VOID:
            return
        found = {k: (v or "").lower() for k, v in attrs}
        mark, kept = self._state()
        if tag == "article" or "articlebody" in found.get("itemprop", ""):
            mark |= IN_ARTICLE
        elif tag == "main" or found.get("role") == "main":
            mark |= IN_MAIN
        self._places[tag].append(len(self._open))
        self._open.append((tag, mark, kept and not self._around(tag, found, mark)))

    def _around(self, tag: str, attrs: dict[str, str], mark: int) -> bool:
        if tag in ("html", "body", "main", "article"):
            return False
        if tag in NEVER_TEXT or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        if attrs.get("role") in NEVER_TEXT_ROLES:
            return True
        classes = attrs.get("class", "").split()
        if mark >= IN_ARTICLE:
            return tag not in HEADINGS and any(WITHIN.fullmatch(name) for name in classes)
        names = [*classes, *attrs.get("id", "").split()]
        return tag == "header" or any(AROUND.fullmatch(name) or HEADER.fullmatch(name) for name in names)

    def _innermost(self, tags: set[str]) -> int:
        return max((self._places[tag][-1] for tag in tags if self._places.get(tag)), default=-1)

    def _end_elements(self, tags: set[str], barriers: set[str]) -> None:
        """Close the innermost element of these kinds, unless a barrier is nearer."""
        place = self._innermost(tags)
        if place >= 0 and place >= self._innermost(barriers):
            while len(self._open) > place:
                self._places[self._open.pop()[0]].pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._end_elements({tag}, set())

    def handle_data(self, data: str) -> None:
        if self._state()[1]:
            self._text.append(data)


def text_blocks(html: str | None) -> list[str]:
    """The blocks of a page's articles, its main part or all of it, in page order.

    The first of these counts that holds more than half of the text.
    """
    return _judged_blocks(html)[1]


def _judged_blocks(html: str | None) -> tuple[bool, list[str]]:
    """Whether the articles hold most of a page's text, and its text blocks."""
    blocks = PageBlocks(html or "").blocks
    half = sum(len(text) for _, text in blocks) / 2
    for wanted in (IN_ARTICLE, IN_MAIN):
        chosen = [text for mark, text in blocks if mark & wanted]
        if sum(map(len, chosen)) > half:
            return wanted == IN_ARTICLE, chosen
    return False, [text for _, text in blocks]


@F.arrow_udf(T.StructType().add("certain", "boolean").add("blocks", T.ArrayType(T.StringType())))
def _parsed(pages: pa.Array) -> pa.Array:
    """The text blocks of pages, and whether their articles are sure to be it."""
    judged = (_judged_blocks(page.as_py()) for page in pages)
    return pa.array(
        [{"certain": certain, "blocks": blocks} for certain, blocks in judged],
        pa.struct([("certain", pa.bool_()), ("blocks", pa.list_(pa.string()))]),
    )


@F.arrow_udf(T.ArrayType(T.LongType()))
def _runs(pages: pa.Array) -> pa.Array:
    """A hash of the words that each suffix of a page's word sequence begins with."""
    rows = []
    for page in pages:
        words = " ".join(page.as_py()).split(" ")
        rows.append(
            [
                xxhash.xxh64_intdigest(" ".join(words[k : k + RUN_WORDS])) - 2**63
                for k in range(len(words) - RUN_WORDS + 1)
            ]
        )
    return pa.array(rows, pa.list_(pa.int64()))


@F.arrow_udf(T.StringType())
def _own_text(pages: pa.Array, repeated: pa.Array) -> pa.Array:
    return pa.array(
        [own_text(blocks.as_py(), runs.as_py() or []) for blocks, runs in zip(pages, repeated)], pa.string()
    )


def own_text(blocks: list[str], repeated: list[int]) -> str:
    """Blocks without the words of repeated runs, given by their first words.

    A page that consists of repeated runs only keeps them all.
    """
    covered = {k + n for k in repeated for n in range(RUN_WORDS)}
    kept, at = [], 0
    for block in blocks:
        words = block.split(" ")
        own = [word for k, word in enumerate(words, at) if k not in covered]
        at += len(words)
        if own:
            kept.append(" ".join(own))
    return "\n".join(kept or blocks)


def extract_main_text(
    pages: DataFrame, url_column: str = "url", html_column: str = "html", text_column: str = "main_text"
) -> DataFrame:
    """``pages`` with the main text, one line for each block, instead of the html.

    Character references are decoded and white space within a block becomes
    one space. Left out are menus, headers, footers, sidebars, notices,
    adverts, forms, comments, scripts and styles. A page whose articles hold
    most of the rest yields all of their text. Other pages yield their main part if that
    holds most of it, or else everything, without runs of at least ten words
    that occur on at least three such pages of a host. NULL, empty and textless pages have an empty text. Other
    columns and repeated rows stay.

    Each page is parsed once. The text blocks are stored in the shared folder, where the
    search for repeated runs and the result read them.
    """
    spark = pages.sparkSession
    location = new_location(spark, "page-blocks")
    kept = [c for c in pages.columns if c not in (html_column, text_column)]
    columns = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(kept)]
    pages.select(
        *columns,
        url_host(F.col(url_column)).alias("host"),
        F.xxhash64(url_column, html_column).alias("page"),
        _parsed(F.col(html_column)).alias("parsed"),
    ).select("*", "parsed.*").drop("parsed").write.parquet(location)
    stored = spark.read.parquet(location)

    others = stored.where("not certain")
    runs = others.select("host", "page", F.posexplode(_runs("blocks"))).withColumnsRenamed(
        {"pos": "at", "col": "run"}
    )
    repeated = (
        runs.select("host", "run", "page")
        .distinct()
        .groupBy("host", "run")
        .agg(F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") >= REPEATING_PAGES)
    )
    covered = (
        runs.join(repeated, ["host", "run"], "left_semi")
        .groupBy("page")
        .agg(F.collect_set("at").alias("repeated"))
    )
    own = others.join(covered, "page", "left").withColumn("text", _own_text("blocks", "repeated"))
    sure = stored.where("certain").withColumn("text", F.array_join("blocks", "\n"))
    names = [F.col(f"c{k}").alias(c) for k, c in enumerate(kept)]
    return sure.select(*names, F.col("text").alias(text_column)).unionByName(
        own.select(*names, F.col("text").alias(text_column))
    )
