"""Labels and thresholds of the customer feature table and its reports.

The order data carries Russian status and payment labels; every rule compares
them exactly, so they live here as configuration rather than in the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Order status and payment type labels as the source system writes them.
DELIVERED = "Доставлено"
CANCELLED = "Отменено"
PROMO_CODE = "промокод"
MONEY_TRANSFER = "денежный перевод"

# Order-count band labels, from the smallest band to the largest:
# one order, 2 to 5 orders, 6 to 10 orders, 11 orders or more.
SEGMENT_LABELS = ("1 заказ", "2-5 заказов", "6-10 заказов", "11 и более заказов")
# Largest order count of each band except the last, which is open-ended.
SEGMENT_UPPER_BOUNDS = (1, 5, 10)


@dataclass(frozen=True)
class Labels:
    """Exact label texts; near spellings never match."""

    delivered: str = DELIVERED
    cancelled: str = CANCELLED
    promo: str = PROMO_CODE
    money_transfer: str = MONEY_TRANSFER

    @property
    def closed(self) -> tuple[str, str]:
        """Statuses of a closed order: delivered or cancelled."""
        return (self.delivered, self.cancelled)


@dataclass(frozen=True)
class MartConfig:
    """Settings of the feature table build.

    top_regions: how many of the busiest regions the table covers; None covers
        every non-null region.
    fill_missing: write 0 for missing ratings and costs (True) or keep null.
    max_score / score_divisor: review scores above max_score are on a ten-times
        scale and are repaired by integer division.
    """

    labels: Labels = field(default_factory=Labels)
    top_regions: int | None = 3
    fill_missing: bool = True
    max_score: int = 5
    score_divisor: int = 10

    def with_(self, **changes) -> "MartConfig":
        return replace(self, **changes)


@dataclass(frozen=True)
class ReportConfig:
    """Settings of the four reports over the feature table."""

    min_orders: int = 3
    top_k: int = 15
    year: int = 2023
    segment_labels: tuple[str, ...] = SEGMENT_LABELS
    segment_upper_bounds: tuple[int, ...] = SEGMENT_UPPER_BOUNDS

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


DEFAULT_MART = MartConfig()
DEFAULT_REPORTS = ReportConfig()

# Name of the stored feature table.
MART_TABLE = "product_user_features"
