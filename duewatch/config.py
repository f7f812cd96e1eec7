"""Business rules and their defaults. Each job accepts the rules it uses as parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from duewatch.months import MonthRange

REGION = "kenya"
AS_OF = "2026-03"
BUSINESS_UTC_OFFSET = timedelta(hours=3)

# Days past due at which an account counts towards portfolio at risk (PAR).
PAR_DAYS = 30
# Scores at or above this threshold are classified as defaults.
CLASS_THRESHOLD = 0.6
# Positive (default) class weight, as a fraction of the weight that fully balances the classes.
POSITIVE_WEIGHT_FACTOR = 0.75

SCORE_COLUMN = "par30_probability"
LABEL_COLUMN = "par30_next_month"


@dataclass(frozen=True)
class RiskBands:
    """Inclusive lower score bounds of the Medium and High risk segments."""

    medium: float = 0.3
    high: float = 0.6

    def __post_init__(self) -> None:
        if not 0 <= self.medium <= self.high <= 1:
            raise ValueError(f"risk bands must rise within 0 to 1, got {self}")


DEFAULT_RISK_BANDS = RiskBands()


@dataclass(frozen=True)
class Splits:
    """Chronological, non-overlapping train, validation and test periods."""

    train: MonthRange = MonthRange.of("2023-01", "2025-08")
    validation: MonthRange = MonthRange.of("2025-09", "2025-11")
    test: MonthRange = MonthRange.of("2025-12", "2026-02")

    def __post_init__(self) -> None:
        if (
            self.train.last >= self.validation.first
            or self.validation.last >= self.test.first
        ):
            raise ValueError(
                "train, validation and test must follow each other without overlap"
            )

    @property
    def by_name(self) -> dict[str, MonthRange]:
        """The periods keyed by their value in the ``dataset`` column."""
        return {"train": self.train, "validation": self.validation, "test": self.test}

    @property
    def span(self) -> MonthRange:
        """The month range from the start of training to the end of testing."""
        return MonthRange(self.train.first, self.test.last)

    def shifted(self, months: int) -> Splits:
        """Shift all periods by ``months``; a shift of 1 maps feature months to target months."""
        return Splits(*(period.shifted(months) for period in self.by_name.values()))


DEFAULT_SPLITS = Splits()


@dataclass(frozen=True)
class Policy:
    """Business rules that vary between scoring workflows.

    Attributes:
        region: The country to score, matched exactly against the source data.
        newest_record_anywhere: Select each customer's latest account record before filtering by
            region, which excludes customers who have left the region.
        regional_credit_only: Ignore instalments booked in another country.
        compare_whole_rows: Deduplicate source rows on all columns, including those no feature
            uses, so that an enquiry shows every loaded version.
        unpaid_is_partial: Flag an unpaid instalment as a partial payment as well as a missed one.
        undefined_ratio: The payment ratio to use when no amount was expected.
        account_type: The account type to score, or None for all.
        statuses: The account statuses to score, or None for all.
        score_labelled_row: Score the latest labelled row (the second to last) instead of the
            latest row.
        bands: The risk segment thresholds.
    """

    region: str = REGION
    newest_record_anywhere: bool = False
    regional_credit_only: bool = False
    compare_whole_rows: bool = False
    unpaid_is_partial: bool = False
    undefined_ratio: float | None = None
    account_type: str | None = "PAYG"
    statuses: tuple[str, ...] | None = None
    score_labelled_row: bool = False
    bands: RiskBands = DEFAULT_RISK_BANDS


# Used by the monthly batch job that populates the stores, and to train its model.
BATCH_POLICY = Policy(
    undefined_ratio=0.0,
    statuses=("Advance", "Current", "Arrears", "Pending Repossession"),
    score_labelled_row=True,
)
# Used by CSV exports, which include only customers in good standing.
EXPORT_POLICY = Policy(statuses=("Advance", "Current"))
# Used by ad hoc customer lookups: any account type or status, with more conservative risk bands.
ENQUIRY_POLICY = Policy(
    regional_credit_only=True,
    compare_whole_rows=True,
    unpaid_is_partial=True,
    account_type=None,
    bands=RiskBands(0.2, 0.5),
)
# Used by the research study with tenure-scaled features.
RESEARCH_POLICY = Policy(
    newest_record_anywhere=True,
    statuses=("Arrears", "Current", "Pending Repossession"),
)
