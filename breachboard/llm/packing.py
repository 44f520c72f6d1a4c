"""Packing tokenised documents into training sequences with little padding.

Packing is a cutting-stock problem: sequences are the stock and pieces of
documents the orders. A linear program over patterns is solved from the
histogram of piece lengths alone, new patterns being priced by a knapsack, so
planning costs the same for a thousand documents as for a billion.
"""

from __future__ import annotations

import bisect
import functools
import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from breachboard.sources.workspace import shared_root

SEQUENCE_TOKENS = 2048
LENGTH_STEP = 16
#: Patterns that the planner prices for each piece length, at most.
MOST_PATTERNS_TRIED = 40
END_OF_DOCUMENT = 1
#: Pieces that one task ranks, about.
RANKED_TOGETHER = 100_000
END_OF_TEXT = "<|endoftext|>"
#: How byte-level vocabularies of this family split text before merging bytes.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_PIECES = pa.list_(
    pa.struct(
        [
            ("start", pa.int64()),
            ("length", pa.int64()),
            ("ids_crc32", pa.int64()),
            ("doc_tokens", pa.int64()),
        ]
    )
)
PIECES_TYPE = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>"


class ByteTokenizer:
    """A byte-level vocabulary, read from a file of the ``tokenizers`` package."""

    def __init__(self, path: str):
        self._exact = Tokenizer.from_file(path)
        signs = {sign: byte for byte, sign in enumerate(_byte_signs())}
        ranks = {
            bytes(signs[c] for c in token): number
            for token, number in self._exact.get_vocab(with_added_tokens=False).items()
            if token != END_OF_TEXT
        }
        self._fast = tiktoken.Encoding(
            Path(path).stem,
            pat_str=WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={END_OF_TEXT: self._exact.token_to_id(END_OF_TEXT)},
        )

    def encode(self, text: str) -> np.ndarray:
        """Token ids as the ``tokenizers`` package gives them.

        A library four times as fast finds the same ids, but refuses texts with
        very long runs of white space. Those go to the package itself.
        """
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def _byte_signs() -> list[str]:
    """The sign that stands for each byte in byte-level vocabularies: printable
    ones for themselves, all others for letters from U+0100 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


@functools.cache
def load_tokenizer(path: str) -> ByteTokenizer:
    """The vocabulary of a file, read once in each process."""
    return ByteTokenizer(path)


def document_ids(text: str | None, tokenizer: ByteTokenizer) -> np.ndarray:
    """The token ids of a document, with the end-of-document id added."""
    return np.append(tokenizer.encode(text or ""), END_OF_DOCUMENT).astype("<u4")


def cut_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece of a document: full sequences and what remains."""

    @F.arrow_udf(PIECES_TYPE)
    def pieces(texts: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(tokenizer_path)
        found = []
        for text in texts:
            ids = document_ids(text.as_py(), tokenizer)
            cuts = [(k, ids[k : k + sequence_tokens]) for k in range(0, len(ids), sequence_tokens)]
            found.append(
                [
                    {
                        "start": k,
                        "length": len(part),
                        "ids_crc32": zlib.crc32(part.tobytes()),
                        "doc_tokens": len(ids),
                    }
                    for k, part in cuts
                ]
            )
        return pa.array(found, _PIECES)

    return docs.select(
        F.col(id_column).alias("doc_id"), F.explode(pieces(F.col(text_column))).alias("piece")
    ).select("doc_id", "piece.*")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Assign every token of every document to one place in one sequence.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``. Documents are cut
    only where they exceed a sequence. NULL and empty texts are one token, the
    end of the document; repeated rows are packed as often as they occur, and
    rows without id like any other.

    The driver sees the histogram of lengths, which has a bounded number of
    rows. Pieces are ranked among those of about the same length and take the
    places of the patterns in that order. Ranking is split by hash into as many
    parts as the most frequent length needs.

    ``tokenizer_path`` defaults to the 50k byte-level vocabulary in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    shared_root(spark)
    step = LENGTH_STEP
    pieces = (
        cut_documents(docs, path, id_column, text_column, sequence_tokens)
        .withColumn(
            "size", F.least(F.ceil(F.col("length") / step) * step, F.lit(sequence_tokens))
        )
        .checkpoint()
    )
    histogram = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}
    parts = math.ceil(max(histogram.values(), default=1) / RANKED_TOGETHER)
    hashed = F.xxhash64("doc_id", "start", "ids_crc32", "doc_tokens")
    pieces = pieces.withColumn("part", F.pmod(hashed, F.lit(parts)))
    counts = pieces.groupBy("size", "part").agg(F.count(F.lit(1)).alias("pieces")).checkpoint()
    places = spark.createDataFrame(
        plan_places(histogram, sequence_tokens, step),
        "size long, first_rank long, after_rank long, each long, first_sequence long",
    )
    earlier = F.coalesce(
        F.sum("pieces").over(
            Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    order = Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1).join(
        F.broadcast(counts.select("size", "part", earlier.alias("earlier"))), ["size", "part"]
    ).withColumn("rank", F.col("rank") + F.col("earlier"))
    placed = ranked.join(F.broadcast(places), "size").where(
        "rank >= first_rank and rank < after_rank"
    ).withColumn(
        "sequence_id",
        F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("each")),
    )
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
    filled = F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, 0))
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        (filled - F.col("length")).alias("offset"),
    )


def plan_places(
    histogram: dict[int, int], capacity: int, step: int = LENGTH_STEP
) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each size go to which sequences.

    Rows are size, first rank, rank after the last, pieces of that size in each
    sequence, and the first sequence's number.
    """
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for pattern, times in choose_patterns(histogram, capacity, step):
        for size, each in sorted(pattern.items()):
            rows.append((size, used[size], used[size] + each * times, each, sequence))
            used[size] += each * times
        sequence += times
    return rows


def choose_patterns(
    histogram: dict[int, int], capacity: int, step: int = LENGTH_STEP
) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces by size) and how often to use each.

    The linear program's solution is rounded down. The few pieces that are
    left, at most some for each pattern, go where they fit best.
    """
    chosen = [({capacity: 1}, histogram[capacity])] if histogram.get(capacity) else []
    sizes = sorted(s for s, n in histogram.items() if n and s < capacity)
    if not sizes:
        return chosen
    left = {s: histogram[s] for s in sizes}
    for pattern, times in _solve_patterns(sizes, [histogram[s] for s in sizes], capacity, step):
        whole = min([int(times + 1e-6), *(left[s] // n for s, n in pattern.items())])
        if whole > 0:
            chosen.append((pattern, whole))
            for size, n in pattern.items():
                left[size] -= n * whole
    open_sequences: list[tuple[int, int]] = []
    contents: list[Counter[int]] = []
    for size in reversed(sizes):
        for _ in range(left[size]):
            at = bisect.bisect_left(open_sequences, (size, -1))
            if at == len(open_sequences):
                contents.append(Counter())
                room, number = capacity, len(contents) - 1
            else:
                room, number = open_sequences.pop(at)
            contents[number][size] += 1
            bisect.insort(open_sequences, (room - size, number))
    return chosen + [(dict(c), 1) for c in contents]


def _solve_patterns(
    sizes: list[int], demand: list[int], capacity: int, step: int, tolerance: float = 1e-3
) -> list[tuple[dict[int, int], float]]:
    """The linear program: fewest sequences that hold all pieces.

    Column generation with the simplex method. It starts from patterns
    of one size each and adds the pattern that the dual prices value most,
    until none is worth more than a sequence or the solution is within
    ``tolerance`` of its lower bound.
    """
    units = np.array(sizes) // step
    room, n = capacity // step, len(sizes)
    wanted = np.array(demand, dtype=float)
    columns = np.diag(room // units).astype(float)
    times = wanted / np.diag(columns)
    for _ in range(MOST_PATTERNS_TRIED * n):
        prices = np.linalg.solve(columns.T, np.ones(n))
        worth, column = _best_pattern(prices, units, room)
        if worth <= 1 + 1e-7 or times.sum() <= (prices @ wanted) / worth * (1 + tolerance):
            break
        change = np.linalg.solve(columns, column)
        falls = change > 1e-6
        if not falls.any():
            break
        limits = np.where(falls, times / np.where(falls, change, 1), np.inf)
        columns[:, int(np.argmin(limits))] = column
        times = np.maximum(np.linalg.solve(columns, wanted), 0)
    return [
        ({sizes[i]: int(columns[i, j]) for i in np.flatnonzero(columns[:, j])}, times[j])
        for j in np.argsort(-times)
    ]


def _best_pattern(prices: np.ndarray, units: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits, by dynamic programming."""
    gain = np.zeros(room + 1)
    gain[units] = np.maximum(prices, 0)
    best = np.zeros(room + 1)
    taken = np.zeros(room + 1, dtype=int)
    for space in range(1, room + 1):
        values = gain[1 : space + 1] + best[space - 1 :: -1][:space]
        taken[space] = values.argmax() + 1
        best[space] = values[taken[space] - 1]
    column = np.zeros(len(units))
    index = {int(u): i for i, u in enumerate(units)}
    space = room
    while space > 0:
        if taken[space] in index and gain[taken[space]] > 0:
            column[index[int(taken[space])]] += 1
        space -= taken[space]
    return float(best[room]), column
