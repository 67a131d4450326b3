"""Column expressions: text cleaning, strict integer parsing and numeric helpers."""

from cytocohort.functions.text import clean, is_blank, parse_int, int_is_valid
from cytocohort.functions.numeric import erfc, round_half_even, share

__all__ = ["clean", "is_blank", "parse_int", "int_is_valid", "erfc", "round_half_even", "share"]
