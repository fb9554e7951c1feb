"""Change data capture (CDC): applying change feeds and tracking record history.

A feed has the columns change_id, changed_at and change_type, followed by the full record. Changes
may be out of order or duplicated. Any change_type other than 'D' is an upsert.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.columns import concat_true_condition_names
from starsmith.operators.cleansing import drop_null_keys
from starsmith.operators.frames import union_all
from starsmith.operators.joins import sparse_filter_join
from starsmith.operators.ordering import OrderedRows, assign_surrogate_key
from starsmith.operators.versions import latest_per_key

LAST_CHANGE_ID_COL = "last_change_id"
INSERT, DELETE = "I", "D"


def is_delete() -> Column:
    """Return a condition that is true for delete changes."""
    return F.col("change_type") == DELETE


def get_latest_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key by changed_at, then change_id, dropping null keys."""
    return latest_per_key(drop_null_keys(feed, keys), keys, "changed_at", ["change_id"])


def apply_changes(
    target_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply one upsert or delete per key, replacing or removing all existing rows with that key.

    Upserted rows record their change_id in last_change_id.
    """
    upserts = changes.where(~is_delete()).drop("changed_at", "change_type")
    unchanged = sparse_filter_join(target_df, changes, keys, "left_anti")
    return union_all(
        [unchanged, upserts.withColumnRenamed("change_id", LAST_CHANGE_ID_COL)]
    )


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that differ between two snapshots, each with one row per key.

    change_kind is 'added', 'removed' or 'changed'. For 'changed' rows, changed_columns lists the
    columns that differ under null-safe comparison.
    """
    value_cols = [col for col in old.columns if col not in keys]
    before, after = F.col("before"), F.col("after")
    joined = old.select(*keys, F.struct(*value_cols).alias("before")).join(
        new.select(*keys, F.struct(*value_cols).alias("after")), list(keys), "full"
    )
    kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = concat_true_condition_names(
        {col: ~before[col].eqNullSafe(after[col]) for col in value_cols}
    )
    return joined.where(~before.eqNullSafe(after)).select(
        *keys,
        kind.alias("change_kind"),
        F.when(kind == "changed", changed_cols).alias("changed_columns"),
    )


def build_version_history(
    snapshot: DataFrame, feed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history of each record, with version_no, valid_from and valid_to.

    The snapshot row is the first version and has a null valid_from. No-op changes, such as
    redeliveries, create no version. A delete closes the current version, and the key may be
    reinserted later.
    """
    value_cols = [col for col in snapshot.columns if col not in keys]
    record = F.struct(*value_cols)
    state = F.col("state")
    changes = drop_null_keys(feed, keys).select(
        *keys, F.when(~is_delete(), record).alias("state"), "changed_at", "change_id"
    )
    states = union_all([snapshot.select(*keys, record.alias("state")), changes])
    versions = (
        OrderedRows.of(states, keys, ["changed_at", "change_id"])
        .with_previous("earlier_state", "state")
        .where(~state.eqNullSafe(F.col("earlier_state")))
        .with_next("valid_to", "changed_at")
        .with_running_totals(version_no=state.isNotNull().cast("int"))
        .rows()
    )
    return versions.where(state.isNotNull()).select(
        *keys,
        F.col("version_no").cast("int"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def update_key_registry(
    registry: DataFrame | None, ids: DataFrame, surrogate_key: str, load_no: int
) -> DataFrame:
    """Update a surrogate key registry with the distinct natural keys (`ids`) of one load.

    Existing ids keep their surrogate key and first_load. New ids are numbered in ascending order
    after the highest key ever assigned. Ids missing from the load are retained with is_active set
    to false, so keys are never reused.
    """
    natural_keys = ids.columns
    max_key = 0
    existing_dfs = []
    active_ids = ids.withColumn("is_active", F.lit(True))
    if registry is not None:
        max_key = registry.agg(F.max(surrogate_key)).first()[0] or 0
        existing_entries = registry.drop("is_active").join(
            active_ids, natural_keys, "left"
        )
        existing_dfs = [existing_entries.fillna({"is_active": False})]
        active_ids = active_ids.join(registry, natural_keys, "left_anti")
    new_entries = assign_surrogate_key(
        active_ids, surrogate_key, natural_keys, start=max_key + 1
    )
    entries = union_all(
        [*existing_dfs, new_entries.withColumn("first_load", F.lit(load_no))]
    )
    return entries.select(*natural_keys, surrogate_key, "first_load", "is_active")
