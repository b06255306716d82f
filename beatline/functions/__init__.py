"""Scalar column functions: parsing, rendering and file-name metadata."""

from beatline.functions.filenames import (
    district_from_filename,
    district_slug,
    feed_of_file,
    kind_from_filename,
)
from beatline.functions.text import (
    coordinate_text,
    exact_decimal_text,
    lower_case,
    null_if_missing,
    parse_double,
    point_ewkt,
    resolve_outcome,
    strip_decimal_zeros,
    title_case,
)

__all__ = [
    "coordinate_text",
    "district_from_filename",
    "district_slug",
    "exact_decimal_text",
    "feed_of_file",
    "kind_from_filename",
    "lower_case",
    "null_if_missing",
    "parse_double",
    "point_ewkt",
    "resolve_outcome",
    "strip_decimal_zeros",
    "title_case",
]
