"""Column expressions shared by the operators."""

from stagelens.functions.columns import as_flag, as_long, ratio_or_zero

__all__ = ["as_flag", "as_long", "ratio_or_zero"]
