"""Reusable column expressions.

Everything here builds a ``Column`` that Catalyst compiles into generated
code; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Merchant categories treated as high risk, compared lower-cased.
HIGH_RISK_CATEGORIES = ("gambling", "crypto", "wire_transfer", "money_order", "prepaid_card", "adult")

# Earth radius in kilometres for the great-circle distance.
EARTH_RADIUS_KM = 6371.0

# A decimal number as text: optional minus, digits, optional point and digits.
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(text) -> Column:
    """Landed amount text to a double.

    Surrounding white space is trimmed; anything that is not a plain decimal
    number (null, empty, ``NaN``, ``12,50``, ``1 200.00``, words) becomes 0.
    Digits are kept as written.
    """
    t = trimmed(text)
    return (F.when(t.rlike(_DECIMAL_TEXT), t.cast("double"))
            .otherwise(F.lit(0.0)))


def trimmed(text) -> Column:
    """Text without white space at its ends."""
    return F.regexp_replace(_col(text).cast("string"), r"^\s+|\s+$", "")


def is_amount(text) -> Column:
    """Whether ``parse_amount`` can read the text; false for null."""
    return F.coalesce(trimmed(text).rlike(_DECIMAL_TEXT), F.lit(False))


def epoch_second(ts) -> Column:
    """Whole epoch seconds (floor) of a timestamp, exact integer arithmetic."""
    us = F.unix_micros(_col(ts))
    # us minus its remainder is a whole multiple of 10^6, so the division is exact.
    return ((us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def half_even(x, scale: int = 0) -> Column:
    """Round half to even ("banker's rounding"), as Python's ``round``."""
    return F.bround(_col(x), scale)


def safe_ratio(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(_col(num), _col(den))


def finite_or_zero(x) -> Column:
    """Null, NaN and +/-infinity become 0.0; other values pass through."""
    c = _col(x).cast("double")
    return (F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0))
            .otherwise(c))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def high_risk_flag(category) -> Column:
    """1 when the category, lower-cased only, is a high-risk one; null gives 0."""
    return F.coalesce(F.lower(_col(category)).isin(*HIGH_RISK_CATEGORIES), F.lit(False)).cast("int")


def clean_category(category) -> Column:
    """Category text trimmed and lower-cased, for grouping reports."""
    return F.lower(F.trim(_col(category)))
