"""Model evaluation metrics. Each function takes rows with a probability and a 0/1 label."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from duewatch.config import (
    DEFAULT_RISK_BANDS,
    CLASS_THRESHOLD,
    LABEL_COLUMN,
    SCORE_COLUMN,
    RiskBands,
)
from duewatch.functions.dates import format_month
from duewatch.functions.risk import is_contacted, predicted_class
from duewatch.functions.values import to_flag, total
from duewatch.operators.ordering import (
    BLOCK_ID,
    repartition_by_block,
    assign_range_blocks,
    add_running_totals,
)
from duewatch.operators.splits import class_count_columns

# Quantiles used to summarise each class, with a relative rank error of 1 / SKETCH_ACCURACY.
AUC_QUANTILES = 500
SKETCH_ACCURACY = 10_000


def compute_exact_auc(
    scored: DataFrame, by: Sequence[str] = (), sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute ROC AUC per group: the probability that a default outranks a non-default.

    Ties count as half. Rows are aggregated to one per distinct score. Concordant pairs are then
    counted within score ranges in parallel, and finally across ranges, so no task sorts a whole
    group and no pairs are generated. ``sums`` names extra values to sum per group in the same pass.
    """
    extra_aggs = [F.sum(value).alias(name) for name, value in (sums or {}).items()]
    per_score = _count_tied_pairs(
        scored.groupBy(*by, SCORE_COLUMN).agg(*class_count_columns(), *extra_aggs)
    )
    blocks = repartition_by_block(assign_range_blocks(per_score, by, [SCORE_COLUMN]))
    per_block = _count_concordant_pairs(blocks, [*by, BLOCK_ID], SCORE_COLUMN)
    per_group = _count_concordant_pairs(per_block, by, BLOCK_ID)
    pair_count = col("positives").cast("double") * col("negatives")
    return per_group.withColumn("auc", try_divide("wins", pair_count)).drop("wins")


def compute_approx_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC per group to within 0.003, using one mergeable quantile sketch per class.

    Quantiles adapt to the score density, so the error bound holds for any distribution,
    which fixed-width bins cannot guarantee.
    """
    midpoints = ", ".join(f"{(i + 0.5) / AUC_QUANTILES}D" for i in range(AUC_QUANTILES))

    def build_class_sketch(label: int) -> Column:
        class_score = when(col(LABEL_COLUMN) == label, col(SCORE_COLUMN))
        quantiles = percentile_approx(
            class_score, expr(f"array({midpoints})"), SKETCH_ACCURACY
        )
        return struct(lit(label).alias(LABEL_COLUMN), quantiles.alias("quantiles"))

    group_columns = [*by, "classes"]
    sketches = scored.groupBy(*by).agg(
        struct(*class_count_columns()).alias("classes"),
        array(build_class_sketch(0), build_class_sketch(1)).alias("sketches"),
    )
    quantile_points = sketches.select(*group_columns, inline("sketches")).withColumn(
        SCORE_COLUMN, explode("quantiles")
    )
    per_score = _count_tied_pairs(
        quantile_points.groupBy(*group_columns, SCORE_COLUMN).agg(
            *class_count_columns()
        )
    )
    auc = try_divide("wins", col("positives") * col("negatives"))
    return _count_concordant_pairs(per_score, group_columns, SCORE_COLUMN).select(
        *by, "classes.*", auc.alias("auc")
    )


def build_scorecard(
    scored: DataFrame, by: str, bands: RiskBands = DEFAULT_RISK_BANDS
) -> DataFrame:
    """Return each group's row count, mean score, exact AUC and default capture rate."""
    captured_flag = to_flag(
        is_contacted(col(SCORE_COLUMN), bands) & (col(LABEL_COLUMN) == 1)
    )
    row_count = col("positives") + col("negatives")
    return compute_exact_auc(
        scored, [by], sums={"score_sum": col(SCORE_COLUMN), "caught": captured_flag}
    ).select(
        by,
        row_count.alias("row_count"),
        "positives",
        (col("score_sum") / row_count).alias("avg_probability"),
        "auc",
        try_divide("caught", "positives").alias("capture_rate"),
    )


def build_classification_report(
    scored: DataFrame, by: Sequence[str], threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    label = col(LABEL_COLUMN)
    predicted = predicted_class(col(SCORE_COLUMN), threshold)
    classes = (0, 1)
    counts = scored.groupBy(*by).agg(
        *(count_if(label == c).alias(f"actual_{c}") for c in classes),
        *(count_if(predicted == c).alias(f"called_{c}") for c in classes),
        *(
            count_if((label == c) & (predicted == c)).alias(f"right_{c}")
            for c in classes
        ),
    )
    n_actual, n_predicted, n_correct = (
        [col(f"{prefix}_{c}") for c in classes]
        for prefix in ("actual", "called", "right")
    )
    row_count = n_actual[0] + n_actual[1]

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def build_row(name: str, metrics: Sequence[Column], support: Column) -> Column:
        named_metrics = zip(metrics, ("precision_value", "recall_value", "f1_value"))
        values = (value.alias(metric_name) for value, metric_name in named_metrics)
        return struct(lit(name).alias("report_line"), *values, support.alias("support"))

    def compute_class_metrics(c: int) -> list[Column]:
        f1 = safe_divide(2 * n_correct[c], n_predicted[c] + n_actual[c])
        return [
            safe_divide(n_correct[c], n_predicted[c]),
            safe_divide(n_correct[c], n_actual[c]),
            f1,
        ]

    metric_pairs = list(zip(compute_class_metrics(0), compute_class_metrics(1)))
    report_rows = [
        *(build_row(str(c), compute_class_metrics(c), n_actual[c]) for c in classes),
        build_row(
            "accuracy",
            [safe_divide(n_correct[0] + n_correct[1], row_count)] * 3,
            row_count,
        ),
        build_row("macro avg", [(a + b) / 2 for a, b in metric_pairs], row_count),
        build_row(
            "weighted avg",
            [
                safe_divide(a * n_actual[0] + b * n_actual[1], row_count)
                for a, b in metric_pairs
            ],
            row_count,
        ),
    ]
    return counts.select(*by, inline(array(*report_rows)))


def compute_default_rates(scored: DataFrame, *by: str) -> DataFrame:
    """Return the row count and actual default rate of each group."""
    default_rate = avg(LABEL_COLUMN).alias("actual_default_rate")
    return scored.groupBy(*by).agg(count("*").alias("row_count"), default_rate)


def build_decile_table(deciles_df: DataFrame) -> DataFrame:
    """Compare predicted and actual default rates per ``risk_decile``; ``customers`` counts rows."""
    return deciles_df.groupBy("risk_decile").agg(
        count("*").alias("customers"),
        avg(SCORE_COLUMN).alias("avg_probability"),
        avg(LABEL_COLUMN).alias("actual_default_rate"),
    )


def compute_gains_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank rows by risk, breaking ties by ``keys``, and add cumulative row and default shares."""
    counts = {"risk_rank": lit(1), "cum_defaults": col(LABEL_COLUMN)}
    ranked = add_running_totals(
        scored.select(*keys, SCORE_COLUMN, LABEL_COLUMN),
        [],
        [desc(SCORE_COLUMN), *keys],
        counts,
    )
    return ranked.select(
        *keys,
        SCORE_COLUMN,
        "risk_rank",
        try_divide("risk_rank", "risk_rank_total").alias("cum_customers"),
        "cum_defaults",
        try_divide("cum_defaults", "cum_defaults_total").alias("cum_default_capture"),
    )


def summarise_outreach_groups(
    scored: DataFrame, month_column: str, bands: RiskBands = DEFAULT_RISK_BANDS
) -> DataFrame:
    """Count rows and distinct customers by contact and default status, per month and overall."""
    defaulted = col(LABEL_COLUMN) == 1
    contacted = is_contacted(col(SCORE_COLUMN), bands)
    quadrant = (
        when(defaulted & contacted, "defaults_reached")
        .when(defaulted, "defaults_missed")
        .when(contacted, "non_defaults_reached")
        .otherwise("non_defaults")
    )
    period = explode(array(format_month(month_column), lit("all")))
    return (
        scored.select("customer_id", quadrant.alias("quadrant"), period.alias("period"))
        .groupBy("period", "quadrant")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
        )
    )


def summarise_default_capture(
    scored: DataFrame, bands: RiskBands = DEFAULT_RISK_BANDS
) -> DataFrame:
    """Return a one-row summary of the defaults that outreach would have reached and missed."""
    defaulted = col(LABEL_COLUMN) == 1
    contacted = is_contacted(col(SCORE_COLUMN), bands)
    total_defaults = count_if(defaulted)
    defaults_reached = count_if(defaulted & contacted)
    return scored.agg(
        total_defaults.alias("total_defaults"),
        defaults_reached.alias("defaults_reached"),
        (total_defaults - defaults_reached).alias("defaults_missed"),
        try_divide(defaults_reached, total_defaults).alias("capture_rate"),
    )


def compute_reach_by_threshold(scored: DataFrame) -> DataFrame:
    """Count the rows and defaults that score at or above each threshold from 1% to 99%."""
    score = col(SCORE_COLUMN)
    # Floating-point multiplication can cross a threshold, so compare directly with the nearest one.
    nearest_percent = rint(score * 100)
    percent = (
        when(score >= nearest_percent / 100, nearest_percent)
        .otherwise(nearest_percent - 1)
        .cast("int")
    )
    # A placeholder row with a null label keeps every threshold in the report for empty input.
    placeholder = scored.sparkSession.range(1).select(lit(0), lit(None))
    binned = scored.select(percent.alias("percent"), LABEL_COLUMN).union(placeholder)
    histogram = binned.groupBy("percent").agg(*class_count_columns())

    is_reached = col("percent") >= col("threshold_pct")
    defaults_reached = total(when(is_reached, col("positives")))
    rows_reached = defaults_reached + total(when(is_reached, col("negatives")))
    per_threshold = histogram.withColumn(
        "threshold_pct", explode(sequence(lit(1), lit(99)))
    )
    return per_threshold.groupBy("threshold_pct").agg(
        rows_reached.alias("reached"),
        defaults_reached.alias("defaults_reached"),
        try_divide(defaults_reached, rows_reached).alias("hit_rate"),
        try_divide(defaults_reached, F.sum("positives")).alias("capture_rate"),
    )


def _count_tied_pairs(per_score: DataFrame) -> DataFrame:
    return per_score.withColumn("wins", col("positives") / 2 * col("negatives"))


def _count_concordant_pairs(
    partial_counts: DataFrame, by: Sequence[str], order_column: str
) -> DataFrame:
    """Merge score-ordered partial counts, pairing each row's positives with preceding negatives."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = coalesce(
        F.sum("negatives").over(preceding_window), lit(0)
    ).cast("double")
    pair_counts = partial_counts.withColumn(
        "wins", col("wins") + col("positives") * preceding_negatives
    )
    sum_columns = [
        name for name in partial_counts.columns if name not in (*by, order_column)
    ]
    return pair_counts.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
