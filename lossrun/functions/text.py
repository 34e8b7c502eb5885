"""Text expressions: customer-name cleaning, slugs, key abbreviation, escaping."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A two-letter code in parentheses, such as a state "(OH)" or "(Va)", is
# dropped from customer names; longer codes such as "(USA)" stay.
STATE_CODE_PATTERN = r"\([A-Za-z]{2}\)"


def clean_group_name(name: Column | str) -> Column:
    """Customer name as printed in titles.

    Every '/' and every single quote becomes one space, then every
    parenthesised two-letter code is removed. Nothing is trimmed or collapsed;
    backslashes, accents and longer codes remain. NULL stays NULL.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.translate(col, "/'", "  "), STATE_CODE_PATTERN, "")


@F.pandas_udf(T.StringType())
def ascii_fold(text: pd.Series) -> pd.Series:
    """Fold letters to ASCII by compatibility decomposition; drop what remains
    non-ASCII. Arrow-batched: Spark has no Unicode normalization function."""
    return text.map(
        lambda s: None
        if s is None
        else unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    )


def slugify(title: Column | str) -> Column:
    """URL slug of a title: ASCII-folded, characters other than letters, digits,
    underscore, white space and hyphen removed, trimmed, lower-cased, and runs
    of hyphens or white space made one '-'."""
    col = F.col(title) if isinstance(title, str) else title
    kept = F.regexp_replace(ascii_fold(col), r"[^\w\s-]", "")
    trimmed = F.regexp_replace(kept, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"[-\s]+", "-")


def abbreviate_keys(keys: Column | str, front: int = 3, back: int = 1) -> Column:
    """Short display of a key list: up to ``front + back`` keys joined with
    ', '; longer lists print the first ``front``, then ',..., ', then the last
    ``back`` keys."""
    col = F.col(keys) if isinstance(keys, str) else keys
    return F.when(F.size(col) <= front + back, F.array_join(col, ", ")).otherwise(
        F.concat(
            F.array_join(F.slice(col, 1, front), ", "),
            F.lit(",..., "),
            F.array_join(F.slice(col, -back, back), ", "),
        )
    )


def html_escape(text: Column) -> Column:
    """Escape the five HTML-special characters."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
