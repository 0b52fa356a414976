"""Column-level building blocks shared by batch and streaming operators."""

from pricewise.functions.columns import flag, nan_to_null, safe_divide
from pricewise.functions.rounding import round_cents_exact, round_cents_rint

__all__ = [
    "flag",
    "nan_to_null",
    "round_cents_exact",
    "round_cents_rint",
    "safe_divide",
]
