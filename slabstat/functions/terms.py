"""Web-search term of a card name: at most four words.

Print numbers (``199/165``, ``TG05``, ``SWSH020``), dashes, slashes,
parenthesised notes, possessive ``'s`` and stand-alone numbers are removed.
Words inside the parentheses that name a print class are kept and appended
when the remaining name lacks them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words kept from parenthesised notes, as the card vendor spells print classes.
KEPT_WORDS = ["vmax", "vstar", "ex", "gx", "v", "alt", "art", "secret", "full", "alternate", "shining", "mega"]

MAX_WORDS = 4


def search_term(name: Column) -> Column:
    n = F.lower(F.coalesce(name, F.lit("")))
    n = F.regexp_replace(n, r"(?U)\d+/\d+", " ")
    n = F.regexp_replace(n, r"[-/]", " ")
    n = F.regexp_replace(n, r"(?U)\b[a-z]{1,3}\d+\b", " ")
    groups = F.regexp_extract_all(n, F.lit(r"\(([^)]*)\)"), 1)
    kept = F.array(*[F.lit(w) for w in KEPT_WORDS])
    extra = F.filter(
        F.flatten(F.transform(groups, lambda g: F.split(g, r"(?U)\s+"))),
        lambda w: F.array_contains(kept, w),
    )
    n = F.regexp_replace(n, r"\([^)]*\)", " ")
    n = F.replace(n, F.lit("'s"), F.lit(""))
    n = F.regexp_replace(n, r"(?U)\b\d+\b", " ")
    n = F.trim(F.regexp_replace(n, r"(?U)\s+", " "))
    words = F.filter(F.split(n, " "), lambda w: w != "")
    added = F.filter(extra, lambda e: ~F.array_contains(words, e))
    return F.array_join(F.slice(F.concat(words, added), 1, MAX_WORDS), " ")
