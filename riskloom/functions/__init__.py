"""Column-level functions: pure Spark expressions, no Python per row."""

from riskloom.functions.columns import (
    HIGH_RISK_CATEGORIES,
    clean_category,
    epoch_second,
    finite_or_zero,
    half_even,
    haversine_km,
    high_risk_flag,
    parse_amount,
    safe_ratio,
)
