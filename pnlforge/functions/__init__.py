"""Column expressions shared by the models and reports."""

from pnlforge.functions.columns import (
    amount_if,
    eur_divide,
    eur_multiply,
    money,
    month_start,
    month_text,
    parse_month,
    pct,
    ratio_half_up,
    rate4,
    round_money,
    shortest_text,
    sum_or_null,
)

__all__ = [
    "amount_if", "eur_divide", "eur_multiply", "money", "month_start", "month_text",
    "parse_month", "pct", "ratio_half_up", "rate4", "round_money", "shortest_text",
    "sum_or_null",
]
