"""Mining phrases whose words stand together more often than by chance.

Every word opens a window of up to five words. Only these longest windows are
counted; the counts of shorter phrases are sums over the windows that begin with
them, which a ROLLUP gives for all lengths at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachboard.sources.workspace import shared_root

LONGEST = 5
LEAST_COUNT = 100
PHRASES = 2000
#: A phrase goes if a longer one has this share of its occurrences, in percent.
ABSORBED = 100
NO_LANGUAGE = "und"
#: The map of frequent runs of words has 2**26 bits, which are 8 MB.
MAP_BITS = 26
TEXT_BYTES_AT_ONCE = 4_000_000
RUNS_AT_ONCE = 4_000_000
WINDOWS_AT_ONCE = 500_000
RANKING_PARTS = 64

#: Stands for the end of a piece of text; no UTF-8 text holds it.
_END = b"\xff"
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else 255 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]


def text_words(texts: list[bytes]) -> list[bytes]:
    """Words of several texts, with a mark after each piece of text."""
    return _END.join([*texts, b""]).translate(_NORMAL).replace(_END, b" \xff ").split()


def run_hashes(words: list[bytes], language: str, longest: int) -> list[np.ndarray]:
    """Hashes of the runs of one word, two words and so on from each place on.

    They are zero where the piece of text ends before the run does.
    """
    marks = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    is_word = marks != np.uint64(xxhash.xxh3_64_intdigest(_END))
    single = np.where(is_word, _mixed(marks ^ np.uint64(xxhash.xxh3_64_intdigest(language))), np.uint64(0))
    runs = [single]
    for k in range(1, longest):
        complete = (runs[-1] != 0) & (_later(single, k) != 0)
        runs.append(np.where(complete, _mixed(runs[-1] + _later(single, k)), np.uint64(0)))
    return runs


def _later(values: np.ndarray, places: int) -> np.ndarray:
    """For each place the value some places on, or zero beyond the end."""
    return np.append(values, np.zeros(places, values.dtype))[places:]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _MIX
    return np.maximum(hashes ^ (hashes >> np.uint64(32)), np.uint64(1))


def _is_frequent(runs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which runs are marked in a bit map; missing runs, with hash zero, never are."""
    slot = (runs & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
    return (runs != 0) & (frequent[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language each, some megabytes at once."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        for number, language in enumerate(languages.dictionary.to_pylist()):
            waiting, size = [], 0
            for text in batch.column(1).filter(pc.equal(languages.indices, number)).cast(pa.binary()):
                waiting.append(text.as_py())
                size += len(waiting[-1])
                if size >= TEXT_BYTES_AT_ONCE:
                    yield language, waiting
                    waiting, size = [], 0
            yield language, waiting


def _run_counter(length: int, frequent: Broadcast | None):
    """Counts runs of words by their hashes, where the two runs that are a word
    shorter are frequent. Without a map all runs count, and single words do where
    they belong to a frequent pair."""

    def runs_of(texts: list[bytes], language: str) -> np.ndarray:
        runs = run_hashes(text_words(texts), language, max(2, length))
        if frequent is None:
            return runs[-1][runs[-1] != 0]
        if length == 1:
            pairs = _is_frequent(runs[1], frequent.value)
            return runs[0][pairs | np.append(False, pairs)[:-1]]
        shorter = _is_frequent(runs[-2], frequent.value)
        return runs[-1][(runs[-1] != 0) & shorter & _later(shorter, 1)]

    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        runs, times = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(times)], ["run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for language, texts in _texts_by_language(batches):
            waiting.append(runs_of(texts, language))
            size += len(waiting[-1])
            if size >= RUNS_AT_ONCE:
                yield counted(waiting)
                waiting, size = [], 0
        if size:
            yield counted(waiting)

    return count


def _window_counter(frequent: Broadcast):
    """Counts windows of words, which end early where a run isn't frequent."""

    def windows(texts: list[bytes], language: str) -> Iterator[tuple[str | bytes, ...]]:
        words = text_words(texts)
        runs = run_hashes(words, language, LONGEST)
        goes_on, length = runs[0] != 0, np.zeros(len(words), dtype=np.int64)
        unknown = np.count_nonzero(goes_on)
        for run in runs:
            goes_on = goes_on & _is_frequent(run, frequent.value)
            length += goes_on
        unknown -= np.count_nonzero(length)
        yield from repeat((language,), int(unknown))
        yield from zip(repeat(language), compress(words, length == 1))
        for at in np.flatnonzero(length > 1).tolist():
            yield (language, *words[at : at + length[at]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str | bytes, ...]] = Counter()
        for language, texts in _texts_by_language(batches):
            counts.update(windows(texts, language))
            if len(counts) >= WINDOWS_AT_ONCE:
                yield _windows_batch(counts)
                counts.clear()
        yield _windows_batch(counts)

    return count


def _windows_batch(counts: Counter[tuple[str | bytes, ...]]) -> pa.RecordBatch:
    """One column for each word of the windows, NULL after the last."""
    columns = list(zip_longest(*counts)) or [()] * (1 + LONGEST)
    columns += [(None,) * len(counts)] * (1 + LONGEST - len(columns))
    words = [pa.array(column, pa.binary()).cast(pa.string()) for column in columns[1:]]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.string()), *words, pa.array(counts.values(), pa.int64())],
        ["lang", *_WORDS, "n"],
    )


def frequent_runs(texts: DataFrame, least: int, length: int, known: Broadcast | None = None) -> np.ndarray:
    """A bit map of the hashes of runs that occur at least ``least`` times.

    Of ``length`` words, those count that the runs in ``known`` leave possible. The
    map has a fixed size. Runs that share a bit only make windows longer than needed.
    """
    slot = F.col("run").bitwiseAND(F.lit((1 << MAP_BITS) - 1)) + 1
    parts = (
        texts.mapInArrow(_run_counter(length, known), "run long, n long")
        .groupBy("run")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
        .groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    )
    found = np.zeros(1 << (MAP_BITS - 3), dtype=np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        found[(row["part"] - 1) * len(bits) : row["part"] * len(bits)] = bits
    return found


def count_phrases(texts: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Occurrences of all phrases of two to five words that occur ``least`` times,
    and of the single words in them.

    ``texts`` has ``lang`` and ``text``. Returns ``lang``, ``words``, how many
    they are (``length``) and ``n``. One row for each language, of length 0, has
    the number of all its words.

    All runs of words within a frequent phrase are frequent. So frequent runs are
    found length by length, each from the one before, and windows end where a run
    isn't frequent. What they leave out can't reach ``least``.
    """
    context = texts.sparkSession.sparkContext
    found = frequent_runs(texts, least, 2)
    found |= frequent_runs(texts, 1, 1, context.broadcast(found))
    for length in range(3, LONGEST + 1):
        found |= frequent_runs(texts, least, length, context.broadcast(found))
    count = _window_counter(context.broadcast(found))
    schema = f"lang string, {', '.join(f'{w} string' for w in _WORDS)}, n long"
    windows = texts.mapInArrow(count, schema).groupBy("lang", *_WORDS).agg(F.sum("n").alias("n"))
    length = LONGEST - F.bit_count(F.grouping_id())
    words = F.array_compact(F.array(*_WORDS))
    return (
        windows.rollup("lang", *_WORDS)
        .agg(F.sum("n").alias("n"), length.alias("length"))
        .select("lang", words.alias("words"), "length", "n")
        .where((F.col("length") == F.size("words")) & ((F.col("n") >= least) | (F.col("length") == 0)))
    )


def mine_collocations(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    least: int = LEAST_COUNT,
    phrases: int = PHRASES,
    absorbed: int = ABSORBED,
) -> DataFrame:
    """The phrases of each language that stand together most beyond chance.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its two parts), ``n`` (words of the language) and ``score``:
    1000 * a * n / (l * r), rounded down, at the cut where it is lowest; of equal
    cuts the first. Phrases have two to five words within a piece of text
    without punctuation or line breaks, and occur at least ``least`` times. A
    phrase inside a longer one goes if that one has ``absorbed`` percent of its
    occurrences. Ties are in the order of occurrences, then of the phrase.

    A NULL language counts as "und". NULL and empty texts hold no words, and
    repeated rows count as often as they occur.
    """
    shared_root(docs.sparkSession)
    texts = docs.where(F.col(text_column).isNotNull()).select(
        F.coalesce(F.col(language_column).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.col(text_column).alias("text"),
    )
    counted = count_phrases(texts, least).checkpoint()
    known = counted.where("length > 0").select("lang", F.array_join("words", " ").alias("part"), "n")
    candidates = counted.where("length > 1").withColumnRenamed("n", "a")

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    cuts = (
        candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
        .select(
            "lang",
            F.array_join("words", " ").alias("phrase"),
            "a",
            "cut",
            part(F.lit(1), F.col("cut")).alias("left"),
            part(F.col("cut") + 1, F.col("length")).alias("right"),
        )
        .join(known.withColumnsRenamed({"part": "left", "n": "l"}), ["lang", "left"])
        .join(known.withColumnsRenamed({"part": "right", "n": "r"}), ["lang", "right"])
        .join(counted.where("length = 0").select("lang", F.col("n").alias("total")), "lang")
    )
    wide = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "total", "l", "r")}
    score = F.call_function("div", wide["a"] * wide["total"] * 1000, wide["l"] * wide["r"])
    scored = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", F.col("total").alias("n"))).alias("best")
    )

    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("length") - 1),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.col("length") - size + 1), lambda first: part(first, size)
            ),
        )
    )
    inside = (
        candidates.where("length > 2")
        .select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    kept = (
        scored.join(inside, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < absorbed * F.col("best.a"), F.lit(True)))
        .select("lang", "phrase", "best.a", "best.l", "best.r", "best.n", "best.score")
    )
    order = (F.desc("score"), F.desc("a"), "phrase")
    part_number = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    in_part = F.row_number().over(Window.partitionBy("lang", part_number).orderBy(*order))
    in_all = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (
        kept.withColumn("rank", in_part)
        .where(F.col("rank") <= phrases)
        .withColumn("rank", in_all.cast("long"))
        .where(F.col("rank") <= phrases)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
