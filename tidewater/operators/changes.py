"""Table changes as DataFrame transforms: latest state, audited upserts, history.

Every function takes the current state and/or a change feed and returns the next
state. Nothing is updated in place; callers write the result to a new location.
All per-key work is expressed as windows or aggregates partitioned by the key,
so a change feed of any size is reduced in one shuffle by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END_DATE = "9999-12-31"


def _row_struct(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    return F.struct(*[F.col(c) for c in (cols or df.columns)])


def _keys_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_state(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Rows at each key's latest ``version``, one per key, with a ``_conflict`` flag.

    Exact repeats count once. ``_conflict`` is true when the latest version holds two
    different rows; the row kept for such a key is arbitrary and should be dropped
    by callers that leave conflicting keys out. Rows with a NULL key are ignored.
    Conflicts are detected exactly by comparing the least and greatest whole-row
    struct at the latest version, inside one window partitioned by the key.
    """
    keys = list(keys)
    cols = df.columns
    w = Window.partitionBy(*keys)
    row = _row_struct(df, cols)
    latest = (
        df.filter(_keys_not_null(keys))
        .withColumn("_vmax", F.max(version).over(w))
        .filter(F.col(version).eqNullSafe(F.col("_vmax")))
        .withColumn("_lo", F.min(row).over(w))
        .withColumn("_hi", F.max(row).over(w))
        .withColumn("_conflict", ~F.col("_lo").eqNullSafe(F.col("_hi")))
        .drop("_vmax", "_lo", "_hi")
    )
    return latest.dropDuplicates(keys)


def current_rows(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per key the row with the latest ``version``; keys whose latest version holds
    different rows are left out; exact repeats count once."""
    return latest_state(df, keys, version).filter(~F.col("_conflict")).drop("_conflict")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first under a total order (``order`` must break ties)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def batch_conflicts(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Flag keys that carry two different rows within one batch (one ``version`` value).

    Returns the deduplicated feed with ``_first`` / ``_last`` version per key and a
    per-key ``_conflict`` flag. One shuffle: the feed is clustered by key, and the
    (key, version) window reuses that clustering.
    """
    keys = list(keys)
    deduped = df.filter(_keys_not_null(keys)).repartition(*keys).dropDuplicates()
    w = Window.partitionBy(*keys)
    wb = Window.partitionBy(*keys, version)
    return (
        deduped.withColumn("_first", F.min(version).over(w))
        .withColumn("_last", F.max(version).over(w))
        .withColumn("_n_batch", F.count(F.lit(1)).over(wb))
        .withColumn("_conflict", F.max((F.col("_n_batch") > 1).cast("int")).over(w) > 0)
        .drop("_n_batch")
    )


def net_changes(feed: DataFrame, keys: Sequence[str], version: str) -> tuple[DataFrame, DataFrame]:
    """Collapse a change feed applied batch by batch (ascending ``version``) to its net effect.

    Returns ``(changes, rejected)``: ``changes`` has one row per accepted key with the
    values of its latest batch plus ``_first`` and ``_last`` versions; ``rejected``
    lists keys with two different rows in one batch. Equivalent to applying each batch
    in order, without a per-batch loop.
    """
    flagged = batch_conflicts(feed, keys, version)
    rejected = flagged.filter("_conflict").select(*keys).distinct()
    changes = (
        flagged.filter(~F.col("_conflict") & (F.col(version) == F.col("_last")))
        .drop("_conflict")
    )
    return changes, rejected


def audited_upsert(target: DataFrame | None, feed: DataFrame, keys: Sequence[str], version: str,
                   inserted_col: str = "inserted_at", updated_col: str = "updated_at"
                   ) -> tuple[DataFrame, DataFrame]:
    """Upsert a change feed into ``target`` keeping inserted-at and updated-at stamps.

    A key present in the feed takes all values of its latest batch row (source NULLs
    overwrite); inserted-at is the first batch that held it (or the target's earlier
    stamp), updated-at the latest batch. Keys with conflicting rows in one batch are
    rejected: left unchanged in the target (absent when new) and returned separately.
    Returns ``(next_state, rejected_keys)``. Reapplying the same feed changes nothing.
    """
    keys = list(keys)
    data_cols = feed.columns
    changes, rejected = net_changes(feed, keys, version)
    src = changes.select(
        *data_cols,
        F.col("_first").alias(inserted_col),
        F.col("_last").alias(updated_col),
    )
    if target is None:
        return src, rejected
    t = target.alias("t")
    s = src.withColumn("_in_src", F.lit(True)).alias("s")
    joined = t.join(s, on=keys, how="full_outer")
    in_src = F.col("s._in_src").isNotNull()
    out = [F.col(k) for k in keys]
    for c in data_cols:
        if c in keys:
            continue
        out.append(F.when(in_src, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    out.append(F.when(in_src, F.least(F.col(f"s.{inserted_col}"), F.coalesce(F.col(f"t.{inserted_col}"), F.col(f"s.{inserted_col}"))))
               .otherwise(F.col(f"t.{inserted_col}")).alias(inserted_col))
    out.append(F.when(in_src, F.col(f"s.{updated_col}")).otherwise(F.col(f"t.{updated_col}")).alias(updated_col))
    return joined.select(*out), rejected


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 set_cols: Sequence[str] | None = None, condition: Column | None = None) -> DataFrame:
    """Type 1 upsert: matched keys take the source values (all or ``set_cols``), new
    keys are inserted, unmatched target rows stay. Matching uses presence flags, so a
    source NULL overwrites. ``condition`` (over ``t.`` / ``s.`` columns) limits updates."""
    keys = list(keys)
    cols = target.columns
    set_cols = [c for c in (set_cols or cols) if c not in keys]
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    j = t.join(s, on=keys, how="full_outer")
    in_t, in_s = F.col("t._in_t").isNotNull(), F.col("s._in_s").isNotNull()
    take_src = in_s & (~in_t | (F.coalesce(condition, F.lit(True)) if condition is not None else F.lit(True)))
    out = [F.col(k) for k in keys]
    for c in cols:
        if c in keys:
            continue
        if c in set_cols:
            out.append(F.when(take_src, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}") if c in source.columns else F.lit(None)).alias(c))
    return j.select(*out)


def merge_latest(target: DataFrame | None, feed: DataFrame, keys: Sequence[str],
                 order: Sequence[Column]) -> DataFrame:
    """Reduce a feed to its first row per key under ``order`` and upsert it."""
    reduced = latest_per_key(feed, keys, order)
    if target is None:
        return reduced
    return merge_upsert(target, reduced.select(*target.columns), keys)


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign columns where ``cond`` is true; other rows unchanged (NULL condition = false)."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; a NULL predicate keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def delete_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete rows whose key appears in ``keys_df`` (anti join, never collected)."""
    return df.join(keys_df.select(*keys), on=list(keys), how="left_anti")


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows by column name."""
    return target.unionByName(rows)


def migrate_columns(df: DataFrame, add: dict[str, str] | None = None, rename: dict[str, str] | None = None,
                    drop: Sequence[str] = (), retype: dict[str, str] | None = None) -> DataFrame:
    """Add (typed NULL), rename, drop or retype columns in one projection."""
    add, rename, retype = add or {}, rename or {}, retype or {}
    out = []
    for c in df.columns:
        if c in drop:
            continue
        col = F.col(c)
        if c in retype:
            col = col.cast(retype[c])
        out.append(col.alias(rename.get(c, c)))
    out += [F.lit(None).cast(t).alias(n) for n, t in add.items()]
    return df.select(*out)


def append_evolving(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append a batch that may bring new columns; missing values become NULL."""
    return target.unionByName(batch, allowMissingColumns=True)


def detect_changes(dim: DataFrame, source: DataFrame, keys: Sequence[str],
                   tracked: Sequence[str], label: str = "change_type") -> DataFrame:
    """Label source rows INSERT (key not in ``dim``) or UPDATE (a tracked column differs,
    NULL-safely); unchanged rows are dropped. Returns the source columns plus ``label``."""
    keys = list(keys)
    d = dim.select(*keys, *[F.col(c).alias(f"_d_{c}") for c in tracked]).withColumn("_in_dim", F.lit(True))
    j = source.join(d, on=keys, how="left")
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_d_{c}"))
    labelled = j.withColumn(
        label,
        F.when(F.col("_in_dim").isNull(), F.lit("INSERT")).when(differs, F.lit("UPDATE")),
    )
    return labelled.filter(F.col(label).isNotNull()).select(*source.columns, label)


def scd2_history(versions: DataFrame, keys: Sequence[str], tracked: Sequence[str], effective: str,
                 start_col: str = "start_date", end_col: str = "end_date",
                 current_col: str = "is_current") -> DataFrame:
    """Type 2 history from dated rows: a row opens a version unless it equals the version
    before it in all ``tracked`` columns (NULL equals NULL). Intervals are half open:
    each version ends where the next starts; the last ends 9999-12-31 and is current."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(effective)
    prev = F.lag(F.struct(*[F.col(c) for c in tracked])).over(w)
    opened = versions.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*[F.col(c) for c in tracked]))
    ).drop("_prev")
    w2 = Window.partitionBy(*keys).orderBy(effective)
    nxt = F.lead(effective).over(w2)
    return (
        opened.withColumn(start_col, F.col(effective))
        .withColumn(end_col, F.coalesce(nxt, F.lit(OPEN_END_DATE).cast("date")))
        .withColumn(current_col, nxt.isNull())
    )


def scd2_apply(history: DataFrame | None, source: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               effective: str, start_col: str = "start_date", end_col: str = "end_date",
               current_col: str = "is_current") -> DataFrame:
    """Apply a dated source batch to a type 2 history: close changed versions, open new
    ones, add new keys, keep unchanged ones. Several changes to one key in a batch are
    ordered by ``effective``; no-op changes are dropped. Reapplying a batch changes nothing."""
    keys = list(keys)
    cols = [*keys, *tracked]
    rows = source.select(*cols, F.col(effective).alias("_eff"))
    if history is not None:
        rows = history.select(*cols, F.col(start_col).alias("_eff")).unionByName(rows)
    rows = rows.dropDuplicates([*keys, "_eff", *tracked])
    out = scd2_history(rows, keys, tracked, "_eff", start_col, end_col, current_col)
    return out.select(*cols, start_col, end_col, current_col)


def snapshot_as_of(history: DataFrame, keys: Sequence[str], version: str, as_of) -> DataFrame:
    """Table state at ``as_of`` from change rows: latest row per key at or before it;
    keys whose kept version holds different rows are left out."""
    return current_rows(history.filter(F.col(version) <= F.lit(as_of)), keys, version)


def snapshot_restore(history: DataFrame, keys: Sequence[str], version: str, as_of,
                     compare: Sequence[str], action_col: str = "action") -> DataFrame:
    """Change rows that bring the current state back to the state at ``as_of``.

    DELETE for keys only in the current state (values NULL), INSERT for keys only in the
    old state, UPDATE when a ``compare`` column differs NULL-safely; values are the old
    state's. Keys with conflicting rows in either state are ignored.
    """
    keys = list(keys)
    old = latest_state(history.filter(F.col(version) <= F.lit(as_of)), keys, version)
    cur = latest_state(history, keys, version)
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in compare],
                   F.col("_conflict").alias("_o_conflict"), F.lit(True).alias("_in_old"))
    c_ = cur.select(*keys, *[F.col(c).alias(f"_c_{c}") for c in compare],
                    F.col("_conflict").alias("_c_conflict"), F.lit(True).alias("_in_cur"))
    j = o.join(c_, on=keys, how="full_outer").filter(
        ~F.coalesce(F.col("_o_conflict"), F.lit(False)) & ~F.coalesce(F.col("_c_conflict"), F.lit(False))
    )
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"_o_{c}").eqNullSafe(F.col(f"_c_{c}"))
    action = (
        F.when(F.col("_in_old").isNull(), F.lit("DELETE"))
        .when(F.col("_in_cur").isNull(), F.lit("INSERT"))
        .when(differs, F.lit("UPDATE"))
    )
    return (
        j.withColumn(action_col, action)
        .filter(F.col(action_col).isNotNull())
        .select(*keys, action_col, *[F.col(f"_o_{c}").alias(c) for c in compare])
    )


def history_summary(history: DataFrame, key: str, version: str) -> DataFrame:
    """Per batch (distinct ``version``): rows landed, keys inserted (first seen in that
    batch), keys updated (seen before), deleted (always 0: the feed has no deletes)."""
    landed = history.groupBy(F.col(version).alias("batch_date")).agg(F.count(F.lit(1)).alias("rows_landed"))
    pairs = history.filter(F.col(key).isNotNull()).select(key, version).distinct()
    first = pairs.withColumn("_first", F.min(version).over(Window.partitionBy(key)))
    per_batch = first.groupBy(F.col(version).alias("batch_date")).agg(
        F.count_if(F.col(version) == F.col("_first")).alias("inserted"),
        F.count_if(F.col(version) > F.col("_first")).alias("updated"),
    )
    return (
        landed.join(per_batch, "batch_date", "left")
        .select(
            "batch_date", "rows_landed",
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
            F.lit(0).cast("bigint").alias("deleted"),
        )
    )


def history_prune(history: DataFrame, key: str, version: str, cutoff) -> DataFrame:
    """Drop change rows superseded before ``cutoff``: keep every row from the cutoff on
    and, per key, all rows at its latest version before the cutoff. Exact repeats once."""
    cut = F.lit(cutoff).cast(history.schema[version].dataType)
    before = F.when(F.col(version) < cut, F.col(version))
    return (
        history.dropDuplicates()
        .withColumn("_keep_v", F.max(before).over(Window.partitionBy(key)))
        .filter((F.col(version) >= cut) | (F.col(version) == F.col("_keep_v")))
        .drop("_keep_v")
    )


# The audited upsert under its warehouse name.
merge_audited = audited_upsert


def copy_table(spark, source: DataFrame, target: str, version_col: str | None = None, as_of=None,
               keys: Sequence[str] | None = None) -> DataFrame:
    """Independent copy of a table, optionally of its state at ``as_of`` (from change rows
    with ``version_col`` and ``keys``); written to ``target`` and read back."""
    rows = source if as_of is None else snapshot_as_of(source, keys, version_col, as_of)
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
