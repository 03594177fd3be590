"""Map a probability of default to one of four risk bands."""

import math
from typing import NamedTuple

from riskloom.functions.numbers import is_finite
from riskloom.functions.sql import literal


class RiskBand(NamedTuple):
    """A score range from ``floor`` (inclusive) to the next band's ``floor`` (exclusive)."""

    floor: float
    name: str
    severity: str
    advice: str


# The lender's bands, ordered from lowest to highest risk.
RISK_BANDS = (
    RiskBand(-math.inf, "low", "success", "Acceptable"),
    RiskBand(0.1, "low-medium", "info", "Fairly low; still check"),
    RiskBand(0.4, "medium", "warning", "Needs more information"),
    RiskBand(0.7, "high", "danger", "Decline or review very closely"),
)


def get_band_field(score: str, field: str = "name") -> str:
    """Return the name, severity or advice of a score's band, or null for a null or non-finite score."""
    when_clauses = " ".join(
        f"WHEN {score} >= {literal(band.floor)} THEN {literal(getattr(band, field))}"
        for band in reversed(RISK_BANDS)
    )
    return f"IF({is_finite(score)}, CASE {when_clauses} END, NULL)"


def get_band_name_or_unscored(score: str) -> str:
    """Return the name of a score's band, or ``unscored`` for a null or non-finite score."""
    return f"coalesce({get_band_field(score)}, 'unscored')"
