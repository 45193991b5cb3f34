"""Native string expressions shared by the extraction and cleaning jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as whitespace, as a Java regex class.
UNICODE_SPACE = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"

# One-to-one Cyrillic-to-Latin letters used for column names; space maps to '_'.
CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщъыьэюяАБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ "
LATIN = "abvgdeejzijklmnoprstufhccss_y_euaABVGDEEJZIJKLMNOPRSTUFHCCSS_Y_EUA_"

_PY_TABLE = str.maketrans(CYRILLIC, LATIN)
_UNSAFE = re.compile(r"[^_a-zA-Z0-9]+")


def ustrip(c: Column) -> Column:
    """Strip Unicode whitespace at both ends, like Python's ``str.strip()``."""
    return F.regexp_replace(c, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def normalize_ws(c: Column) -> Column:
    """Collapse each run of LF, tab, CR and no-break space into one space, then
    trim ordinary spaces at both ends. Inner runs of ordinary spaces are kept."""
    return F.trim(F.regexp_replace(c, "[\n\t\r\u00a0]+", " "))


def transliterate(c: Column) -> Column:
    """Cyrillic to Latin, one character each; other characters unchanged."""
    return F.translate(c, CYRILLIC, LATIN)


def safe_name(c: Column) -> Column:
    """Transliterate, then replace each run outside ``[_a-zA-Z0-9]`` with ``_``."""
    return F.regexp_replace(transliterate(c), "[^_a-zA-Z0-9]+", "_")


def safe_name_py(key: str) -> str:
    """Driver-side twin of :func:`safe_name`, for renaming DataFrame columns."""
    return _UNSAFE.sub("_", key.translate(_PY_TABLE))


def money(c: Column) -> Column:
    """Leading run of digits, spaces and no-break spaces as an integer.

    NULL when the text does not start with a digit (or does not fit a bigint).
    """
    run = F.regexp_extract(c, "^([0-9][0-9 \u00a0]*)", 1)
    return _digits_to_long(F.regexp_replace(run, "[ \u00a0]", ""))


def _digits_to_long(c: Column) -> Column:
    """Digits as a bigint; an empty string (no digits) gives NULL."""
    return c.try_cast("bigint")


def leading_int(c: Column) -> Column:
    """Leading ASCII digits of the text as an integer, NULL if none."""
    return _digits_to_long(F.regexp_extract(c, "^([0-9]+)", 1))
