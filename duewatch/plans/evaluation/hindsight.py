"""Point-in-time portfolio snapshots and a backtest that measures look-ahead bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from duewatch.config import (
    AS_OF,
    BATCH_POLICY,
    LABEL_COLUMN,
    SCORE_COLUMN,
    DEFAULT_SPLITS,
    Policy,
)
from duewatch.functions.dates import truncate_to_month, is_in_or_before_month
from duewatch.model.scoring import with_scores
from duewatch.months import MonthLike, MonthRange, parse_month
from duewatch.operators import features, rewind
from duewatch.operators.accounts import (
    ACCOUNT_KEY,
    get_current_accounts,
    has_scored_status,
    has_scored_type,
)
from duewatch.operators.features import FEATURES, HISTORY_ORDER, LOOKBACK_ROWS, ROW_KEY
from duewatch.operators.metrics import build_scorecard
from duewatch.operators.ordering import ROW_NO, HistoryWindow
from duewatch.operators.panel import build_panel
from duewatch.plans.locations import saved_model
from duewatch.plans.portfolio.ledger import join_payments_to_schedules
from duewatch.session import SHUFFLE_PARTITIONS
from duewatch.sources.files import export_reports
from duewatch.sources.schemas import (
    CREDIT_HISTORY,
    INSTALMENT_PAYMENTS,
    INSTALMENT_SCHEDULES,
    STATUS_CHANGES,
)
from duewatch.sources.store import TableSpec, Store
from duewatch.sources.tables import read_sources, read_table, read_tables
from duewatch.workspace import join_path, materialize, new_output_dir

HINDSIGHT_SCORE = "hindsight_probability"

SNAPSHOTS_SPEC = TableSpec(
    {
        "as_of_month": "date",
        "customer_id": "bigint",
        "account_id": "bigint",
        "expected_date": "date",
        "final_amount_paid": "double",
        "total_balance": "double",
        "days_late": "bigint",
        "status_then": "string",
    },
    key=(),
    partition_by="as_of_month",
)


def month_end_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    first_as_of: MonthLike = DEFAULT_SPLITS.validation.first,
    last_as_of: MonthLike = DEFAULT_SPLITS.test.last,
    output_dir: str | None = None,
) -> DataFrame:
    """Snapshot the amounts, days late and status of every instalment due by each past month end.

    Later payments are subtracted from the amount paid and added back to the balance, and days late
    is capped at the instalment's age at month end. Overwrites only the partitions of the requested
    months and returns the full snapshot table.
    """
    months = MonthRange.of(first_as_of, last_as_of)
    credit = read_table(spark, data_dir, CREDIT_HISTORY)
    due_instalments = credit.filter(is_in_or_before_month("expected_date", months.last))
    first_month = greatest(truncate_to_month("expected_date"), lit(months.first))
    as_of_month = explode(
        sequence(first_month, lit(months.last), expr("INTERVAL 1 MONTH"))
    )
    joined = rewind.join_later_changes(
        due_instalments, _load_later_changes(spark, data_dir, credit, months)
    )

    path = join_path(
        output_dir or new_output_dir(spark, "snapshots"), "month_end_snapshots"
    )
    snapshot_store = Store(spark, path, SNAPSHOTS_SPEC)
    snapshot_store.replace_partitions(
        rewind.rewind_instalments(
            joined.withColumn("as_of_month", as_of_month), months
        ),
        months,
    )
    return snapshot_store.read()


def point_in_time_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    first_as_of: MonthLike = DEFAULT_SPLITS.validation.first,
    last_as_of: MonthLike = DEFAULT_SPLITS.test.last,
    outcomes_until: MonthLike = AS_OF,
    model_path: str | None = None,
    output_dir: str | None = None,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Score past months using both point-in-time data and current (hindsight) data.

    Each customer is scored on their last row of the month if their month-end status was eligible.
    Labels use outcomes through ``outcomes_until``. Also exports a ``hindsight`` report comparing
    the monthly AUC and capture rate of the two scores.
    """
    months = MonthRange.of(first_as_of, last_as_of)
    sources = read_sources(spark, data_dir)
    model = saved_model(spark, data_dir, model_path)

    accounts = get_current_accounts(sources.accounts, policy).filter(
        has_scored_type(policy)
    )
    cutoff = max(parse_month(outcomes_until), months.last)
    panel = build_panel(sources, accounts, policy, cutoff, count_first=True)

    # Roll back only the few rows the scores depend on. Repartition by customer before exploding
    # by as-of month so that each row is shuffled once rather than once per month.
    input_rows = materialize(
        _select_snapshot_input_rows(
            features.prepare_history_rows(panel, policy), months
        )
    )
    joined = rewind.join_later_changes(
        input_rows, _load_later_changes(spark, data_dir, input_rows, months)
    )
    joined = joined.repartition(int(spark.conf.get(SHUFFLE_PARTITIONS)), "customer_id")

    def with_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        return features.add_indicators(df, policy).withColumns(
            features.build_feature_columns(window)
        )

    as_of_month = explode(sequence("first_use", "last_use", expr("INTERVAL 1 MONTH")))
    is_as_of_month = col("month") == col("as_of_month")
    hindsight_features = (
        with_features(joined, Window.partitionBy("customer_id").orderBy(ROW_NO))
        .withColumn("as_of_month", as_of_month)
        .withColumn("hindsight", when(is_as_of_month, struct(*FEATURES)))
    )
    snapshot_window = Window.partitionBy("customer_id", "as_of_month").orderBy(ROW_NO)
    point_in_time_features = (
        with_features(
            rewind.rewind_instalments(hindsight_features, months), snapshot_window
        )
        .withColumn(
            "ends_month", is_as_of_month & lead(ROW_NO).over(snapshot_window).isNull()
        )
        .filter(col("ends_month") & has_scored_status(policy, "status_then"))
    )
    id_columns = ["as_of_month", *ROW_KEY, "status_then"]
    point_in_time_scores = with_scores(point_in_time_features, model).select(
        *id_columns, LABEL_COLUMN, col(SCORE_COLUMN).alias("score_then"), "hindsight.*"
    )
    score_columns = col("score_then").alias(SCORE_COLUMN), col(SCORE_COLUMN).alias(
        HINDSIGHT_SCORE
    )
    scored = materialize(
        with_scores(point_in_time_scores, model).select(
            *id_columns, *score_columns, LABEL_COLUMN
        )
    )

    output_dir = output_dir or new_output_dir(spark, "backtest")
    export_reports(spark, {"hindsight": _compare_scores(scored, policy)}, output_dir)
    return scored


def _select_snapshot_input_rows(
    history_rows: DataFrame, months: MonthRange
) -> DataFrame:
    """Select the numbered, labelled history rows needed to score each month end in ``months``.

    A row is needed from month ``first_use`` through ``last_use``. After that, either the customer
    has no more rows to score or there are more than ``LOOKBACK_ROWS`` newer rows.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        last_dependent_month = F.max("month").over(window.rowsBetween(0, LOOKBACK_ROWS))
        expiry_month = lead("month", LOOKBACK_ROWS + 1).over(window)
        last_use = least(
            last_dependent_month, add_months(expiry_month, -1), lit(months.last)
        )
        return features.build_label_column(window) | {"last_use": last_use}

    history_window = HistoryWindow(
        "customer_id",
        features.build_history_sort_keys(),
        build_window_columns,
        0,
        after=LOOKBACK_ROWS + 1,
    )
    return (
        history_window.apply(
            history_rows.select(*ACCOUNT_KEY, "month", *HISTORY_ORDER, "par30")
        )
        .withColumn("first_use", greatest("month", lit(months.first)))
        .filter(col("first_use") <= col("last_use"))
        .drop("account_type", "par30")
    )


def _load_later_changes(
    spark: SparkSession, data_dir: str, credit: DataFrame, months: MonthRange
) -> DataFrame:
    tables = (INSTALMENT_PAYMENTS, INSTALMENT_SCHEDULES, STATUS_CHANGES)
    payments, schedules, status_changes = read_tables(spark, data_dir, *tables)
    later_payments = payments.filter(~is_in_or_before_month("paid_date", months.first))
    due_schedules = schedules.filter(
        is_in_or_before_month("expected_date", months.last)
    )
    return rewind.compute_later_changes(
        credit,
        join_payments_to_schedules(later_payments, due_schedules),
        status_changes,
        months,
    )


def _compare_scores(scored: DataFrame, policy: Policy) -> DataFrame:
    score_columns = [
        col(SCORE_COLUMN).alias("point_in_time"),
        col(HINDSIGHT_SCORE).alias("hindsight"),
    ]
    unpivoted = scored.filter(isnotnull(LABEL_COLUMN)).unpivot(
        ["as_of_month", LABEL_COLUMN], score_columns, "scores", SCORE_COLUMN
    )
    grouped = unpivoted.withColumn("group", struct("as_of_month", "scores"))
    return (
        build_scorecard(grouped, "group", policy.bands)
        .select("group.*", "*")
        .drop("group")
    )
