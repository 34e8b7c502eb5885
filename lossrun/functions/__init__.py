"""Column expressions used by the report operators."""

from lossrun.functions.dates import default_from_date, default_thru_date, is_valid_date
from lossrun.functions.formats import money_text, ratio_text
from lossrun.functions.text import abbreviate_keys, ascii_fold, clean_group_name, html_escape, slugify

__all__ = [
    "abbreviate_keys",
    "ascii_fold",
    "clean_group_name",
    "default_from_date",
    "default_thru_date",
    "html_escape",
    "is_valid_date",
    "money_text",
    "ratio_text",
    "slugify",
]
