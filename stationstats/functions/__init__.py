"""Scalar column functions: landed-text parsing rules and exact one-decimal rounding."""

from .parsing import (
    canonical_state,
    dms_to_decimal,
    half_up_int_text,
    half_up_tenths,
    parse_clock,
    parse_date,
    parse_decimal,
    parse_int,
    parse_number,
    parse_precipitation,
    parse_wind_dir,
    strip_dms_extra,
    tenths_text,
)
from .rounding import exact_mean, rounded_aggregate, rounded_mean, to_tenths, unrounded_aggregate

__all__ = [
    "canonical_state", "dms_to_decimal", "half_up_int_text", "half_up_tenths", "parse_clock",
    "parse_date", "parse_decimal", "parse_int", "parse_number", "parse_precipitation",
    "parse_wind_dir", "strip_dms_extra", "tenths_text", "exact_mean", "rounded_aggregate",
    "rounded_mean", "to_tenths", "unrounded_aggregate",
]
