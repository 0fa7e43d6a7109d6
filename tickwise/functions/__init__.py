"""Column expressions shared by the operators. All run inside the JVM."""

from tickwise.functions.numbers import is_decimal_text, java_double_text, profit_text, strict_double
from tickwise.functions.indicators import rsi_value, signed_single_loss
from tickwise.functions.windows import flatten_window, sliding_window

__all__ = [
    "is_decimal_text", "strict_double", "java_double_text", "profit_text",
    "rsi_value", "signed_single_loss", "sliding_window", "flatten_window",
]
