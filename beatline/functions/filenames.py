"""Column expressions that read metadata out of an uploaded file's name.

Feed files are named '<yyyy>-<mm>-<district-slug>-<kind>.csv'. The slug may
itself hold hyphens, which become spaces in the district name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatline.schema import FEED_KINDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tokens(name: Column) -> Column:
    return F.split(name, "-")


def _middle_tokens(name: Column) -> Column:
    tokens = _tokens(name)
    n = F.size(tokens)
    return F.when(n >= 4, F.slice(tokens, 3, F.greatest(n - 3, F.lit(1))))


def district_slug(file_name: Column | str) -> Column:
    """Tokens from the third to the second-last, joined by hyphens; null for names of fewer than four tokens."""
    return F.array_join(_middle_tokens(_col(file_name)), "-")


def district_from_filename(file_name: Column | str) -> Column:
    """Tokens from the third to the second-last joined by single spaces, case kept."""
    return F.array_join(_middle_tokens(_col(file_name)), " ")


def kind_from_filename(file_name: Column | str) -> Column:
    """Text after the last hyphen (or the whole name) with one trailing '.csv' removed, case kept."""
    return F.regexp_replace(F.substring_index(_col(file_name), "-", -1), r"\.csv$", "")


def feed_of_file(file_name: Column | str) -> Column:
    """'street' or 'outcomes' for a well-formed feed file name, else null.

    A feed file name has at least four hyphen-separated tokens, ends in '.csv'
    and has kind 'street' or 'outcomes' exactly.
    """
    name = _col(file_name)
    kind = kind_from_filename(name)
    well_formed = (F.size(_tokens(name)) >= 4) & name.endswith(".csv") & kind.isin(*FEED_KINDS)
    return F.when(well_formed, kind)
