"""URL column expressions: normalisation, ids and derived page URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_slashes(url: Column) -> Column:
    """Collapse repeated slashes after the host (``https://h//a`` -> ``https://h/a``)."""
    return F.regexp_replace(url, r"(?<!:)/{2,}", "/")


def join_base(base: str, href: Column) -> Column:
    """``base + href`` with repeated slashes collapsed."""
    return collapse_slashes(F.concat(F.lit(base), href))


def strip_query(url: Column) -> Column:
    """The URL before its first ``?``."""
    return F.substring_index(url, "?", 1)


def whole_number(value: Column) -> Column:
    """A string of ASCII digits as BIGINT, else NULL."""
    return F.when(value.rlike(r"^[0-9]+$"), value.try_cast("bigint"))


def member_id(user_url: Column) -> Column:
    """Digits between the last ``.`` and the closing ``/`` of a member URL."""
    digits = F.regexp_extract(user_url, r"\.([^./]*)/$", 1)
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))


def brewery_id(url: Column) -> Column:
    """Number of a URL ending in ``profile/<digits>`` with an optional closing slash."""
    digits = F.regexp_extract(url, r"profile/([0-9]+)/?$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def brewery_url_of_beer(beer_url: Column, base: str) -> Column:
    """``base/beer/profile/<n>/`` from the first number after ``profile/``; NULL without one."""
    digits = F.regexp_extract(beer_url, r"profile/([0-9]+)", 1)
    return F.when(digits != "", F.concat(F.lit(base + "/beer/profile/"), digits, F.lit("/")))
