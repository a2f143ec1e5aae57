"""Column-level helpers: date parsing, decayed sums and text parsing."""

from tickforge.functions.dates import bar_date_from_text, is_weekday, reformat_date_text
from tickforge.functions.decay import chunk_geometry, with_decayed_sums

__all__ = [
    "bar_date_from_text",
    "chunk_geometry",
    "is_weekday",
    "reformat_date_text",
    "with_decayed_sums",
]
