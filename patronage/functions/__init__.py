"""Column expressions shared by the operators; all run inside the JVM."""

from patronage.functions.columns import (
    MONEY,
    day_diff,
    key_hash,
    lowered,
    minute_start,
    money_sum,
    month_start,
    number_or_zero,
    parse_amount,
    round_half_even,
    text_or,
    trimmed,
)
from patronage.functions.stats import ks_p_value, psi_term

__all__ = [
    "MONEY", "day_diff", "key_hash", "lowered", "minute_start", "money_sum", "month_start",
    "number_or_zero", "parse_amount", "round_half_even", "text_or", "trimmed",
    "ks_p_value", "psi_term",
]
