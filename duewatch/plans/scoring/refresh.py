"""Full and incremental feature store refreshes, without scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duewatch.config import AS_OF, BATCH_POLICY, Policy
from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.months import MonthLike, parse_month
from duewatch.operators.accounts import ACCOUNT_KEY, filter_by_customers
from duewatch.operators.features import build_feature_snapshot
from duewatch.plans.locations import open_feature_store
from duewatch.sources.store import CREATED_AT
from duewatch.sources.tables import Sources, read_sources
from duewatch.workspace import materialize, new_output_dir

# Rows loaded at or after this timestamp missed the regular load and count as late-arriving.
LATE_ARRIVAL_CUTOFF = "2026-05-07 00:00:00"


def feature_store_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    output_dir: str | None = None,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Rebuild the feature store with the per-customer snapshot that the monthly batch scores."""
    store = open_feature_store(spark, output_dir or new_output_dir(spark, "features"))
    snapshot_df = build_feature_snapshot(read_sources(spark, data_dir), policy, as_of)
    store.replace(snapshot_df, label=str(parse_month(as_of)))
    return store.read().drop(CREATED_AT)


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    late_from: str = LATE_ARRIVAL_CUTOFF,
    output_dir: str | None = None,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Update the feature store for source rows loaded at or after ``late_from``.

    Features depend on a single customer's rows, so only customers with late-arriving rows are
    recomputed, from their full history, and upserted. A store for a different as-of month raises
    ``ValueError``, and a missing store is first initialised from the on-time rows.
    The ``refreshed`` column flags the recomputed customers.
    """
    store = open_feature_store(spark, output_dir or new_output_dir(spark, "features"))
    month = str(parse_month(as_of))
    if store.is_filled() and store.label() != month:
        raise ValueError(
            f"the store is as of {store.label()}, not {month}; refresh it whole"
        )
    sources = read_sources(spark, data_dir)
    accounts_df, *activity_dfs = sources
    loaded_at = col("sync_timestamp")
    is_late = loaded_at >= timestamp_ntz_literal(late_from)
    if not store.is_filled():
        on_time_sources = Sources(
            accounts_df,
            *(df.filter(loaded_at.isNull() | ~is_late) for df in activity_dfs),
        )
        store.replace(
            build_feature_snapshot(on_time_sources, policy, as_of), label=month
        )

    late_id_dfs = (df.filter(is_late).select("customer_id") for df in activity_dfs)
    late_customers_df = materialize(reduce(DataFrame.union, late_id_dfs).distinct())
    existing_df, *affected_dfs = filter_by_customers(
        late_customers_df, store.read(), *sources
    )
    recomputed_df = materialize(
        build_feature_snapshot(Sources(*affected_dfs), policy, as_of)
    )
    store.upsert(
        recomputed_df,
        deleted_keys=existing_df.join(recomputed_df, ACCOUNT_KEY, "left_anti"),
    )
    refresh_flags_df = late_customers_df.withColumn("refreshed", lit(True))
    stored_df = store.read().drop(CREATED_AT)
    return stored_df.join(refresh_flags_df, "customer_id", "left").fillna(
        {"refreshed": False}
    )
