"""Column expressions shared across operators."""

from panelscore.functions.expressions import (
    cents,
    label_lookup,
    nan_to_null,
    round_half_away,
    round_half_even,
)

__all__ = ["cents", "label_lookup", "nan_to_null", "round_half_away", "round_half_even"]
