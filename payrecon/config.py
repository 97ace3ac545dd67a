"""Run parameters of the reconciliation, bound once per run as literals."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from decimal import Decimal


def first_of_month_minus(d: date, months: int) -> date:
    """First day of ``d``'s month, moved back ``months`` months."""
    index = d.year * 12 + (d.month - 1) - months
    return date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class ReconParams:
    """Thresholds, keys and dates of one reconciliation run.

    ``as_of`` is the closing date of the period: bank deposits are taken from the
    first day of its month minus ``lookback_months`` months, and platform orders
    from ``sales_lookback_days`` days before that.  Neither window has an upper
    bound.
    """

    as_of: date = date(2026, 3, 15)
    lookback_months: int = 2
    sales_lookback_days: int = 30
    # Take orders from this date on instead, for jobs over the whole history.
    sales_from: date | None = None
    fee: Decimal = Decimal("13.92")
    fee_tolerance: Decimal = Decimal("0.75")
    max_diff: Decimal = Decimal("800.00")
    ok_tolerance: Decimal = Decimal("0.02")
    platform: str = "UBER"
    bank_account_key: str = "BANCO_bbva326"
    platform_account_key: str = "UBER"
    # Multiply each order by the number of business days on or after its anchor,
    # as a plain inequality join against the calendar would.
    calendar_fanout: bool = False
    # Compare platform labels and branch names ignoring case and accents.
    accent_insensitive: bool = False

    @property
    def bank_cutoff(self) -> date:
        return first_of_month_minus(self.as_of, self.lookback_months)

    @property
    def sales_cutoff(self) -> date:
        return self.sales_from or self.bank_cutoff - timedelta(days=self.sales_lookback_days)

    def with_(self, **changes) -> "ReconParams":
        return replace(self, **changes)

    # Labels written into the reconciliation lines.
    @property
    def exact_label(self) -> str:
        return f"{self.platform} exact match"

    @property
    def fee_label(self) -> str:
        return f"{self.platform} fee match"

    @property
    def nearest_label(self) -> str:
        return f"{self.platform} remanente match"

    @property
    def pending_label(self) -> str:
        return f"{self.platform} esperado negativo/0 (pendiente)"

    @property
    def pending_prefix(self) -> str:
        return f"{self.platform} esperado negativo/0"

    @property
    def surplus_label(self) -> str:
        return f"{self.platform} sobrante banco (sin match)"


DEFAULT_PARAMS = ReconParams()
