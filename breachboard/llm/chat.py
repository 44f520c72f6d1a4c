"""Rendering logged conversations as training texts.

Chat services often log a conversation anew after every turn, so a log holds
many conversations that are only the beginning of a longer one. Rolling hashes
of every prefix identify them; only maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_OPEN = "<|"
TURN_CLOSE = "<|end|>\n"


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation of a log of turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation
    equal to the beginning of a longer one is left out; of equal conversations
    the one with the smallest ``conv_id`` stays. Returns ``conv_id``,
    ``n_turns``, ``copies`` (how many logged conversations are equal to it),
    ``text`` and ``assistant_spans``: where in ``text`` the assistant's words
    lie, for masking the loss.

    Turns are in the order of ``turn``, NULL last. Repeated rows count once;
    different rows of one turn all stay, ordered by role and text. A NULL role is rendered
    as ``unknown`` and a NULL text as empty; a text cannot open or close a
    turn, since its own markers get a space. Rows without ``conv_id`` belong to
    no conversation and are left out.

    The search for prefixes moves only hashes. Texts are shuffled once, and
    only those of conversations that stay. A conversation becomes one row, so
    it has to fit into one, however many rows the log has.
    """
    logged = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    hashed = _in_order(
        logged.select("conv_id", "turn", "role", _turn_hash().alias("turn_hash"))
    )
    order = _order()
    rolling = [
        F.bit_xor(F.xxhash64(F.lit(seed), "position", "turn_hash")).over(
            order.rowsBetween(Window.unboundedPreceding, 0)
        )
        for seed in (1, 2)
    ]
    prefixes = hashed.select(
        "conv_id",
        F.col("position").alias("n_turns"),
        rolling[0].alias("hash_1"),
        rolling[1].alias("hash_2"),
        F.lead("position").over(order).isNull().alias("whole"),
    )
    key = ["n_turns", "hash_1", "hash_2"]
    whole = prefixes.where("whole").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")
    )
    begun = prefixes.where("not whole").select(*key).distinct()
    maximal = whole.join(begun, key, "left_anti").select("conv_id", "n_turns", "copies")

    kept = logged.withColumn("turn_hash", _turn_hash()).join(maximal, "conv_id")
    role = F.coalesce("role", F.lit("unknown"))
    opening = F.concat(F.lit(TURN_OPEN), _harmless(role), F.lit("|>\n"))
    said = _harmless(F.coalesce("text", F.lit("")))
    end = F.sum(F.length("opening") + F.length("said") + len(TURN_CLOSE)).over(
        order.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(TURN_CLOSE)
    segments = (
        _in_order(kept)
        .withColumns({"opening": opening, "said": said})
        .withColumn("end", end)
        .select(
            "conv_id",
            "n_turns",
            "copies",
            F.struct(
                "position",
                F.concat("opening", "said", F.lit(TURN_CLOSE)).alias("segment"),
                F.when(
                    F.col("role") == "assistant",
                    F.struct((F.col("end") - F.length("said")).alias("start"), "end"),
                ).alias("span"),
            ).alias("part"),
        )
    )
    return (
        segments.groupBy("conv_id")
        .agg(
            F.first("n_turns").alias("n_turns"),
            F.first("copies").alias("copies"),
            F.sort_array(F.collect_list("part")).alias("parts"),
        )
        .select(
            "conv_id",
            "n_turns",
            "copies",
            F.array_join("parts.segment", "").alias("text"),
            F.array_compact("parts.span").alias("assistant_spans"),
        )
    )


def _turn_hash() -> Column:
    """A hash telling apart NULL from empty in both role and text."""
    return F.xxhash64(
        F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")
    )


def _order():
    return Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_first(), "turn_hash"
    )


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns numbered from 1 in their conversation, without repeated rows."""
    order = _order()
    repeated = (
        (F.row_number().over(order) > 1)
        & F.col("turn").eqNullSafe(F.lag("turn").over(order))
        & F.col("turn_hash").eqNullSafe(F.lag("turn_hash").over(order))
    )
    fresh = turns.withColumn("repeated", repeated).where("not repeated").drop("repeated")
    return fresh.withColumn("position", F.row_number().over(order))


def _harmless(text: Column) -> Column:
    """``text`` without sequences that look like turn markers."""
    return F.replace(text, F.lit(TURN_OPEN), F.lit("< |"))
