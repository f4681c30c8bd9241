"""Thresholds, the perk catalogue and the scoring recipe.

Everything here is a frozen value so that a run is fully described by its
parameters.  The defaults are the ones the segmentation has always used.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class CohortRule:
    """Who counts as an active customer.

    A customer is active when they have more than ``more_than`` joined
    session rows that start strictly after midnight of ``cutoff``.
    """

    cutoff: _dt.date = _dt.date(2023, 1, 4)
    more_than: int = 7

    @property
    def cutoff_text(self) -> str:
        return self.cutoff.isoformat() + " 00:00:00"


DEFAULT_RULE = CohortRule()


@dataclass(frozen=True)
class Perk:
    """One reward perk: its segment key, segment label and perk name.

    ``priority`` breaks ties between equal scores (lowest number wins) and
    ``weights`` maps a ranked feature to its weight in the perk-fit score.
    A negative weight means the feature is ranked in descending order.
    """

    priority: int
    key: str
    label: str
    perk: str
    weights: tuple[tuple[str, int], ...] = field(default_factory=tuple)


# The perk catalogue: segment key, segment label and perk name of the five
# perks, in tie-break priority order.
PERKS: tuple[Perk, ...] = (
    Perk(1, "exclusive_discounts", "Price-Sensitive Users", "Exclusive Discounts",
         (("flight_discount_booking_rate", 2), ("hotel_discount_booking_rate", 2))),
    Perk(2, "free_checked_bag", "Baggage-Heavy Travelers", "Free Checked Bag",
         (("avg_checked_bags", 2), ("flight_booking_rate", 1), ("unique_destinations_count", 1))),
    Perk(3, "no_cancellation_fees", "Flexibility-Seeking Travelers", "No Cancellation Fees",
         (("cancellation_rate", 2), ("overall_booking_rate", -2))),
    Perk(4, "free_hotel_meal", "Hotel-Oriented Users", "Free Hotel Meal",
         (("hotel_booking_rate", 2), ("avg_nights", 2))),
    Perk(5, "free_hotel_night_with_flight", "Bundled Travelers", "1 Free Hotel Night (with flight)",
         (("hotel_attach_rate", 2), ("overall_booking_rate", 2))),
)

PERK_KEYS: tuple[str, ...] = tuple(p.key for p in PERKS)

# The ten features every segment report profiles, in report order.
PROFILE_FEATURES: tuple[str, ...] = (
    "overall_booking_rate",
    "flight_booking_rate",
    "hotel_booking_rate",
    "cancellation_rate",
    "hotel_attach_rate",
    "flight_discount_booking_rate",
    "hotel_discount_booking_rate",
    "avg_checked_bags",
    "avg_nights",
    "unique_destinations_count",
)
