"""Feed settings: every value the weekly feed would otherwise hard-code.

The record type and employer identifier identify one plan sponsor, so they have
no built-in default; callers pass them (the jobs pass synthetic ones).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class FeedSettings:
    """Constants of the retirement-plan feed layout and its business rules."""

    record_type: str
    employer_id: int
    payroll_cycle: int = 7
    # Plan companies and the location code each is reported under.
    locations: tuple[tuple[int, int], ...] = ((1, 1), (30, 2))
    # Master status code -> feed status code; anything else is sent blank.
    status_map: tuple[tuple[str, str], ...] = (("I", "T"), ("A", "A"))
    # Department whose employees are not plan eligible.
    ineligible_dept: int = 47
    # Last character of the employee type that marks a part-timer (not eligible).
    ineligible_type_suffix: str = "P"
    # Deduction codes routed to the contribution and the loan money columns.
    contribution_codes: tuple[int, ...] = (401, 402)
    loan_codes: tuple[int, ...] = (410, 411)
    # Salaried employees are credited a flat number of hours per elapsed week.
    salaried_pay_type: str = "S"
    weekly_hours: int = 40
    source_code: str = "A"
    # Calendar: the window ends `lag_days` before the run and spans `window_days`.
    lag_days: int = 2
    window_days: int = 5
    trailing_days: int = 365
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def companies(self) -> tuple[int, ...]:
        return tuple(c for c, _ in self.locations)

    @property
    def feed_codes(self) -> tuple[int, ...]:
        return self.contribution_codes + self.loan_codes

    def with_(self, **changes) -> "FeedSettings":
        return replace(self, **changes)


# Synthetic identifiers used by the jobs and tests; not a real plan sponsor.
DEFAULT_RECORD_TYPE = "FEED1"
DEFAULT_EMPLOYER_ID = 100001


def default_settings(record_type: str = DEFAULT_RECORD_TYPE,
                     employer_id: int = DEFAULT_EMPLOYER_ID) -> FeedSettings:
    return FeedSettings(record_type=record_type, employer_id=employer_id)
