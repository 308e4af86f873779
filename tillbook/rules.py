"""The accounting policy of a posting run: accounts, ratios, labels and upload constants.

The defaults are the chart-of-accounts codes and entry names that the ledger expects.
"""

import json
from dataclasses import dataclass, is_dataclass, replace
from decimal import Decimal

SALES_LEG = 0

# Flag set on every row of an imported day whose item names or flags could not all be restored.
UNKNOWN_FLAG = "(not known)"


@dataclass(frozen=True)
class Leg:
    """The account and label for one line of an adjusting entry."""

    account: str
    label: str


@dataclass(frozen=True)
class OffsetRule:
    """Vouchers are sold two for one, so a day's voucher sales are booked again as a discount."""

    voucher_account: str = "2164"
    liability: Leg = Leg("2164", "GSR B1G1 Sold")
    contra: Leg = Leg("2165", "GSR B1G1 Sold Dscnt")

    @property
    def legs(self) -> dict[int, Leg]:
        """The legs, keyed by journal leg number."""
        return {1: self.liability, 2: self.contra}


@dataclass(frozen=True)
class SplitRule:
    """A day's sales of flagged items are split into a receivable and a discount."""

    flag: str = "x"
    receivable_ratio: Decimal = Decimal("0.2")
    discount_ratio: Decimal = Decimal("0.8")
    receivable: Leg = Leg("1201", "Accounts Receivable")
    discount: Leg = Leg("2163", "GSR PC - Discount")
    contra: Leg = Leg("2162", "GSR PC - Dscnt")

    def __post_init__(self) -> None:
        if isinstance(self.receivable_ratio, float) or isinstance(
            self.discount_ratio, float
        ):
            raise TypeError(
                "split ratios must be Decimal: a float would make the cents inexact"
            )

    @property
    def legs(self) -> dict[int, Leg]:
        """The legs, keyed by journal leg number."""
        return {3: self.receivable, 4: self.discount, 5: self.contra}


@dataclass(frozen=True)
class UploadFormat:
    """Constants and formatting options for the ledger's upload rows."""

    record: str = "GLT"
    account_suffix: str = ".000"
    date_pattern: str = "M/d/yy"
    journal: int = 10
    ref_1: str = ""
    ref_2: str = ""
    description_length: int = 30
    accrual_or_cash: int = 1


@dataclass(frozen=True)
class PostingRules:
    """User-configurable accounting settings for a posting run."""

    offset: OffsetRule = OffsetRule()
    split: SplitRule = SplitRule()
    upload: UploadFormat = UploadFormat()
    tender_account: str = "1099"
    one_site_per_file: bool = True

    @classmethod
    def from_json(cls, text: str) -> "PostingRules":
        """Build rules from the defaults and JSON overrides, e.g. ``{"split": {"flag": "y"}}``."""
        return _apply_overrides(cls(), json.loads(text, parse_float=Decimal))


def _apply_overrides(default, override):
    if not is_dataclass(default):
        return override
    changes = {
        name: _apply_overrides(getattr(default, name), value)
        for name, value in override.items()
    }
    return replace(default, **changes)


DEFAULT_RULES = PostingRules()
