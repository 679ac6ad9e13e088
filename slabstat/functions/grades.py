"""Grade keys: normalisation of raw keys and company / score / label parts.

A raw key from the sales-by-grade map (``PSA_10``, ``cgc9.5``, ``bgs10.0``) is
stored lower-cased with every ``.`` and ``_`` removed (``psa10``, ``cgc95``,
``bgs100``).  A stored key splits into a grading company and a score:
``ungraded`` is (Ungraded, -); a key starting with lower-case ASCII letters and
then digits gives the letters upper-cased and the digits, with a point put
into two-digit scores other than 10 (``cgc95`` is CGC 9.5); any other key is
(its upper-case form, -).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX = r"^([a-z]+)([0-9]+)"


def normalise_grade(raw: Column) -> Column:
    """Stored grade key of a raw sales-by-grade key."""
    return F.translate(F.lower(raw), "._", "")


def grade_company(grade: Column) -> Column:
    letters = F.regexp_extract(grade, _PREFIX, 1)
    return (
        F.when(grade == "ungraded", F.lit("Ungraded"))
        .when(letters != "", F.upper(letters))
        .otherwise(F.upper(grade))
    )


def grade_score(grade: Column) -> Column:
    letters = F.regexp_extract(grade, _PREFIX, 1)
    digits = F.regexp_extract(grade, _PREFIX, 2)
    pointed = F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 1))
    return (
        F.when(grade == "ungraded", F.lit("-"))
        .when(letters == "", F.lit("-"))
        .when((F.length(digits) == 2) & (digits != "10"), pointed)
        .otherwise(digits)
    )


def grade_label(grade: Column) -> Column:
    return F.concat(grade_company(grade), F.lit(" "), grade_score(grade))
