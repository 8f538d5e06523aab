"""Column expressions shared by the operators; all run inside the JVM."""
from earshot.functions.integers import int_from_text
from earshot.functions.rounding import hours, minutes, one_decimal_text, round_quotient

__all__ = ["int_from_text", "minutes", "one_decimal_text", "round_quotient"]
