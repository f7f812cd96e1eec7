"""Property-based tests of feature invariants on generated repayment histories."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from duewatch import plans
from duewatch.config import LABEL_COLUMN
from duewatch.operators.features import FEATURES
from duewatch.sources.schemas import ACCOUNTS, CREDIT_HISTORY
from tests.books import make_account, make_instalment, write_tables
from tests.support import collect_dicts

OUTCOME_STRATEGY = st.fixed_dictionaries(
    {
        "expected_amount": st.sampled_from([100, 100, 250, 0, None]),
        "final_amount_paid": st.sampled_from([100, 0, 33.33, -5, None]),
        "days_late": st.sampled_from([0, 29, 30, 400, None]),
    }
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(OUTCOME_STRATEGY, min_size=9, max_size=14),
    OUTCOME_STRATEGY,
    st.randoms(use_true_random=True),
)
def test_features_depend_only_on_prior_rows_of_same_customer(
    spark, tmp_path_factory, history, other_outcome, rng
):
    """Check that features ignore duplicates and do not leak current or future outcomes.

    Customer 1 has the baseline history, 2 has every row duplicated, 3 is truncated after
    row 8, and 4 has ``other_outcome`` on row 8.
    """
    variants = {
        1: history,
        2: history,
        3: history[:8],
        4: [*history[:7], other_outcome, *history[8:]],
    }
    credit_rows = [
        make_instalment(
            customer_id, date(2025, 1, 1) + timedelta(days=20 * index), **outcome
        )
        for customer_id, outcomes in [*variants.items(), (2, history)]
        for index, outcome in enumerate(outcomes)
    ]
    rng.shuffle(credit_rows)
    tables = {ACCOUNTS: [*map(make_account, variants)], CREDIT_HISTORY: credit_rows}
    result_df = plans.repayment_features(
        spark, write_tables(tmp_path_factory.mktemp("case"), tables)
    )
    rows = collect_dicts(result_df.orderBy("row_no"))

    def get_values(customer_id: int, *columns: str) -> list[list]:
        return [
            [row[c] for c in columns]
            for row in rows
            if row["customer_id"] == customer_id
        ]

    assert get_values(2, *FEATURES, LABEL_COLUMN) == get_values(
        1, *FEATURES, LABEL_COLUMN
    )
    assert get_values(3, *FEATURES) == get_values(1, *FEATURES)[:8]
    assert (
        get_values(4, *FEATURES, LABEL_COLUMN)[7]
        == get_values(1, *FEATURES, LABEL_COLUMN)[7]
    )
