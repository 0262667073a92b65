"""Column expressions: lenient parsing of report text, key cleaning and ratios."""

from equimetrics.functions.text import lenient_int, lenient_number, normalized_key
from equimetrics.functions.ratios import Ratio, ratio

__all__ = ["lenient_int", "lenient_number", "normalized_key", "Ratio", "ratio"]
