"""Represent similarity thresholds as fractions so pairs exactly at the threshold are included."""

from __future__ import annotations

from fractions import Fraction

from blotter.errors import SettingsError


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a decimal threshold to a fraction, e.g. 0.8 to 4/5."""
    if not 0.01 <= threshold <= 1:
        raise SettingsError("a similarity threshold lies between 0.01 and 1")
    return Fraction(threshold).limit_denominator(10_000)
