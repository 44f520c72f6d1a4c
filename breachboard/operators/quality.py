"""Integrity checks, duplicate handling and data-quality audits.

Deduplication is the one operator that must shuffle whole fact rows: every
copy of an incident id has to meet its siblings. Rows are sorted only after
that shuffle, in parts small enough for memory. Listing the surplus copies
needs every copy numbered; that goes through ``number_within_groups``, which spreads a heavily repeated
id over many tasks instead of one. Every other audit reduces the table with
partial aggregation first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachboard.model import FOREIGN_KEYS, INCIDENT_PAYLOAD, KEYS, Model
from breachboard.operators.joins import bounded_broadcast
from breachboard.operators.numbering import expand_counts, number_within_groups

#: Rows in a partition; a task sorts as many whole incident rows in about 60 MB.
ROWS_SORTED_AT_ONCE = 400_000


def survivor_order(columns: Sequence[str] = INCIDENT_PAYLOAD) -> list[Column]:
    """Deterministic tie-break: every other column ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def number_copies(
    df: DataFrame, keys: Sequence[str] = ("incident_id",), order: Sequence[str] | None = None
) -> DataFrame:
    """Add ``rn``: 1, 2, ... within each key, in survivor order. A key's
    copies are numbered across several tasks when it has many."""
    if order is None:
        order = [c for c in df.columns if c not in keys]
    numbered = number_within_groups(df, keys, survivor_order(order), rn="rn")
    return numbered.withColumn("rn", F.col("rn").cast("int"))


def find_duplicates(
    df: DataFrame, keys: Sequence[str] = ("incident_id",), order: Sequence[str] | None = None
) -> DataFrame:
    """The surplus copies of each key (n - 1 of n), numbered from 2; copy 1 is
    the row that ``deduplicate`` keeps.

    Only rows of repeated keys are numbered. They are found from a per-key
    count, which Spark combines on the map side, and a semi-join that
    adaptive execution broadcasts when the repeated keys are few and splits
    when one key is skewed."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    repeated = counts.where(F.col("__n") > 1).select(*[F.col(k).alias("__r_" + k) for k in keys])
    # NULL keys form a group of their own, so the match is NULL-safe.
    same = [df[k].eqNullSafe(repeated["__r_" + k]) for k in keys]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    return number_copies(df.join(repeated, cond, "left_semi"), keys, order).where(F.col("rn") > 1)


def surplus_copy_numbers(df: DataFrame, keys: Sequence[str] = ("incident_id",)) -> DataFrame:
    """``keys`` and ``copy_number`` for every surplus copy: 2..n for a key
    with n rows. Equal to the numbers ``find_duplicates`` gives, but from a
    per-key count that Spark pre-aggregates before the shuffle, without
    moving whole rows."""
    counts = df.groupBy(*keys).agg((F.count(F.lit(1)) - 1).alias("__surplus"))
    return expand_counts(counts, "__surplus", 2, "copy_number")


def deduplicate(
    df: DataFrame, keys: Sequence[str] = ("incident_id",), order: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per key: the first in survivor order. The choice depends
    only on the rows' values, never on partitioning or arrival order.

    Rows are dealt by key before the window. Otherwise Spark would sort every
    input split as well, and a split of well-compressed files holds far more
    rows than fit into memory."""
    if order is None:
        order = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*survivor_order(order))
    dealt = deal_by_key(df, keys)
    return dealt.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def parts_by_key(df: DataFrame) -> int | None:
    """In how many partitions ``deal_by_key`` deals ``df``; None if Spark decides."""
    parts = -(-df.count() // ROWS_SORTED_AT_ONCE)
    return parts if parts > df.sparkSession.sparkContext.defaultParallelism else None


def deal_by_key(df: DataFrame, keys: Sequence[str], parts: int | None = None) -> DataFrame:
    """``df`` partitioned by key, with about ``ROWS_SORTED_AT_ONCE`` rows in a
    partition. Adaptive execution sizes partitions by compressed bytes, so it is
    left to do so only while it would make them smaller than that.

    With the ``parts`` of another table, both join without being shuffled again."""
    parts = parts or parts_by_key(df)
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


def rows_of_known_keys(df: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in the larger table ``known``. Both are dealt by
    the number of keys, as these compress too well to be dealt by bytes."""
    keys = known.select(key)
    parts = parts_by_key(keys)
    return deal_by_key(df, [key], parts).join(deal_by_key(keys, [key], parts), key, "left_semi")


def check_foreign_keys(
    model: Model,
    foreign_keys: Sequence[tuple[str, str, str]] = FOREIGN_KEYS,
    strict: bool = False,
) -> DataFrame:
    """Count fact rows whose key is present but matches no parent row.

    The fact table is first reduced to (key, row count), so each constraint
    shuffles one row per distinct key rather than every incident. NULL keys
    pass; repeated rows count each time. In strict mode the call raises when
    any count is above 0 or a parent key occurs twice.
    """
    tables = {
        "organizations": model.organizations,
        "attack_types": model.attack_types,
        "response_teams": model.response_teams,
    }
    parts = []
    for name, column, parent in foreign_keys:
        parent_keys = tables[parent].select(F.col(KEYS[parent]).alias(column)).distinct()
        counts = (
            model.incidents.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("n"))
        )
        orphans = counts.join(parent_keys, column, "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))
            .select(F.lit(name).alias("constraint_name"), "violations")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if strict:
        bad = [r.constraint_name for r in out.where("violations > 0").collect()]
        dupes = dimension_duplicate_audit(model).limit(1).collect()
        if bad or dupes:
            raise ValueError(
                f"foreign-key check failed: violations in {bad}; duplicate parent keys: {bool(dupes)}"
            )
    return out


def dimension_duplicate_audit(model: Model) -> DataFrame:
    """Key values that occur more than once in each dimension table."""
    parts = []
    for name, df in (
        ("organizations", model.organizations),
        ("attack_types", model.attack_types),
        ("response_teams", model.response_teams),
    ):
        key = KEYS[name]
        parts.append(
            df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "copies")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_value_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every column of each table, beside the table's row count.

    One aggregation pass per table; the wide result is unpivoted with
    ``stack`` into (table, column) rows.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
        )
        pairs = ", ".join(f"'{c}', `__n{i}`" for i, c in enumerate(cols))
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"),
                F.expr(f"stack({len(cols)}, {pairs}) as (column_name, null_count)"),
                F.col("__rows").alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", F.col("null_count").cast("long"), F.col("row_count").cast("long")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row count, non-NULL count, minimum, maximum and mean of numeric
    columns, all as doubles, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"__nn{i}"),
            F.min(v).alias(f"__mn{i}"),
            F.max(v).alias(f"__mx{i}"),
            F.avg(v).alias(f"__av{i}"),
        ]
    wide = df.agg(*aggs)
    pairs = ", ".join(
        f"'{c}', `__nn{i}`, `__mn{i}`, `__mx{i}`, `__av{i}`" for i, c in enumerate(columns)
    )
    return wide.select(
        F.expr(
            f"stack({len(columns)}, {pairs}) as (column_name, non_null, min_value, max_value, mean_value)"
        ),
        F.col("__rows").alias("rows"),
    ).select(
        "column_name",
        F.col("rows").cast("long"),
        F.col("non_null").cast("long"),
        "min_value",
        "max_value",
        "mean_value",
    )


def distinct_values(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Every distinct value of each column, byte for byte, with its row count.

    The columns are unpivoted into (column, value) pairs so one grouped
    aggregation with map-side combining covers all of them.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    return (
        df.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, value)"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "row_count")
    )


def preview(df: DataFrame, n: int = 2, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (all columns ascending, NULLs
    last). Spark plans this as a per-partition top-n, not a full sort."""
    order = list(order or df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


# Validity rules for deduplicated incidents, in report order.
QUARANTINE_REASONS = [
    "null_org",
    "orphan_org",
    "null_team",
    "orphan_team",
    "null_attack",
    "orphan_attack",
    "null_date",
    "date_out_of_span",
    "negative_hours",
    "null_loss",
    "null_status",
]


def quarantine_invalid_incidents(
    model: Model,
    deduplicated: DataFrame | None = None,
    span: tuple[str, str] = ("2019-01-01", "2024-12-31"),
) -> DataFrame:
    """One row per deduplicated incident and validity rule it breaks.

    Key existence is tested by left joins against each dimension's distinct
    keys; the small dimensions are broadcast once their size is checked.
    """
    inc = deduplicated if deduplicated is not None else deduplicate(model.incidents)
    flags = inc.select("incident_id", "incident_date", "org_id", "team_id", "attack_type_id",
                       "resolution_time_hours", "financial_loss_ngn", "status")
    for parent, column, flag in (
        (model.organizations, "org_id", "__has_org"),
        (model.response_teams, "team_id", "__has_team"),
        (model.attack_types, "attack_type_id", "__has_attack"),
    ):
        keys = parent.select(F.col(column)).where(F.col(column).isNotNull()).distinct()
        keys = keys.withColumn(flag, F.lit(True))
        if column != "org_id":
            keys = bounded_broadcast(keys)
        flags = flags.join(keys, column, "left")
    lo, hi = (F.to_date(F.lit(span[0])), F.to_date(F.lit(span[1])))
    rules = {
        "null_org": F.col("org_id").isNull(),
        "orphan_org": F.col("org_id").isNotNull() & F.col("__has_org").isNull(),
        "null_team": F.col("team_id").isNull(),
        "orphan_team": F.col("team_id").isNotNull() & F.col("__has_team").isNull(),
        "null_attack": F.col("attack_type_id").isNull(),
        "orphan_attack": F.col("attack_type_id").isNotNull() & F.col("__has_attack").isNull(),
        "null_date": F.col("incident_date").isNull(),
        "date_out_of_span": (F.col("incident_date") < lo) | (F.col("incident_date") > hi),
        "negative_hours": F.col("resolution_time_hours") < 0,
        "null_loss": F.col("financial_loss_ngn").isNull(),
        "null_status": F.col("status").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(rules[r], F.lit(r)) for r in QUARANTINE_REASONS]),
        lambda x: x.isNotNull(),
    )
    return flags.select("incident_id", F.explode(reasons).alias("reason"))


def data_quality_summary(model: Model, deduplicated: DataFrame | None = None) -> DataFrame:
    """Counts per validity rule plus duplicate statistics, one row each.

    ``duplicate_copies`` is raw rows minus distinct ids; ``changed_duplicates``
    counts ids whose copies are not all identical. Equal rows are counted
    first, so of a much repeated row only counts are shuffled.
    """
    spark = model.incidents.sparkSession
    per_id = (
        model.incidents.groupBy("incident_id", *INCIDENT_PAYLOAD)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("incident_id")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    )
    dup_stats = per_id.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_copies"),
        F.count_if(F.col("versions") > 1).cast("long").alias("changed_duplicates"),
    ).select(
        F.expr("stack(2, 'duplicate_copies', duplicate_copies, 'changed_duplicates', changed_duplicates) as (reason, incidents)")
    )
    flagged = (
        quarantine_invalid_incidents(model, deduplicated)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    reasons = spark.createDataFrame([(r,) for r in QUARANTINE_REASONS], "reason string")
    rule_counts = reasons.join(F.broadcast(flagged), "reason", "left").select(
        "reason", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents")
    )
    return rule_counts.unionByName(dup_stats)


def namesake_organizations(model: Model, deduplicated: DataFrame | None = None) -> DataFrame:
    """Organisation names held by two or more ids, with the number of
    deduplicated incidents filed under any of those ids."""
    inc = deduplicated if deduplicated is not None else deduplicate(model.incidents)
    names = (
        model.organizations.groupBy("org_name")
        .agg(F.count("org_id").alias("org_count"))
        .where(F.col("org_count") > 1)
    )
    ids = model.organizations.select("org_id", "org_name").join(names.select("org_name"), "org_name")
    per_org = inc.where(F.col("org_id").isNotNull()).groupBy("org_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = ids.join(per_org, "org_id", "left").groupBy("org_name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("incident_count")
    )
    return names.join(counts, "org_name").select(
        "org_name", F.col("org_count").cast("long"), "incident_count"
    )
