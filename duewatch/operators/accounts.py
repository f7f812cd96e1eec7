"""Current account selection, scoring eligibility and customer filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from duewatch.config import Policy
from duewatch.operators.cleaning import (
    filter_by_region,
    cast_ids_to_numeric,
    drop_null_rows,
)
from duewatch.operators.joins import prepare_lookup_join
from duewatch.operators.ordering import first_row_per_key

ACCOUNT_KEY = ["customer_id", "account_id"]

# Break ties between records with the same update time, so results do not depend on row order.
TIE_BREAKERS = (
    "account_id",
    "current_account_status",
    "account_type",
    "account_created_at",
    "phone_number",
    "company_region",
)

# A single customer ID, or a DataFrame with one row per ``customer_id``.
CustomerFilter = int | DataFrame


def get_latest_account_records(accounts: DataFrame) -> DataFrame:
    """Return the latest account record per customer, treating a null ``updated_at`` as oldest."""
    sort_keys = [desc_nulls_last("updated_at"), *map(asc_nulls_last, TIE_BREAKERS)]
    return first_row_per_key(
        drop_null_rows(accounts, "customer_id"), ["customer_id"], sort_keys
    )


def get_current_accounts(accounts: DataFrame, policy: Policy) -> DataFrame:
    """Return the current account record for each customer in the policy's region."""
    if policy.newest_record_anywhere:
        return filter_by_region(
            get_latest_account_records(accounts), policy.region, "company_region"
        )
    return get_latest_account_records(
        filter_by_region(accounts, policy.region, "company_region")
    )


def has_scored_type(policy: Policy) -> Column:
    """Return a predicate for the account type that the policy scores."""
    if policy.account_type is None:
        return lit(True)
    return col("account_type") == policy.account_type


def has_scored_status(policy: Policy, column: str = "current_account_status") -> Column:
    """Return a predicate for the account statuses that the policy scores."""
    return (
        lit(True)
        if policy.statuses is None
        else col(column).isin(list(policy.statuses))
    )


def is_eligible(policy: Policy) -> Column:
    """Return a predicate for accounts whose type and status are both eligible for scoring."""
    return has_scored_type(policy) & has_scored_status(policy)


def get_eligible_accounts(accounts: DataFrame, policy: Policy) -> DataFrame:
    """Return the current account records that are eligible for scoring under the policy."""
    return get_current_accounts(accounts, policy).filter(is_eligible(policy))


def parse_customer_ids(requests: DataFrame, column: str) -> DataFrame:
    """Return the distinct customer IDs in a manually maintained list, dropping malformed entries."""
    ids = requests.select(col(column).cast("string").alias("customer_id"))
    return cast_ids_to_numeric(ids, "customer_id").distinct()


def filter_by_customers(customers: CustomerFilter, *dfs: DataFrame) -> list[DataFrame]:
    """Filter each DataFrame to the given customers. A single ID allows predicate pushdown."""
    if isinstance(customers, DataFrame):
        join_customers = prepare_lookup_join(customers, "customer_id")
        return [join_customers(df, "left_semi") for df in dfs]
    return [df.filter(col("customer_id") == customers) for df in dfs]
