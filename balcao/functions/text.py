"""Text rules: whole-value aliases, digit counts, exact phrase sets and titles."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonicalize(col: Column | str, aliases: Mapping[str, str]) -> Column:
    """Replace a whole value found in ``aliases`` by its canonical form; others pass unchanged.

    Matching is exact: case, accents and spaces matter and null stays null.
    The dictionary becomes one literal map, so the lookup stays inside codegen.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not aliases:
        return c
    lookup = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, c), c)


def digit_count(col: Column | str) -> Column:
    """Number of ASCII digits 0-9 in the text; null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.regexp_replace(c, r"[^0-9]", ""))


def is_one_of(col: Column | str, values: Iterable[str]) -> Column:
    """Exact, code-point by code-point membership; null never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(list(values)), F.lit(False))


def leader_title(col: Column | str, words: Iterable[str] = ("Manager", "Chief")) -> Column:
    """True when the title contains one of ``words``, ignoring ASCII letter case.

    Java's ``(?i)`` folds ASCII letters only, which is the intended rule; null is false.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = "(?i)(" + "|".join(_escape(w) for w in words) + ")"
    return F.coalesce(c.rlike(pattern), F.lit(False))


def _escape(word: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in word)


@cache
def _accented() -> tuple[str, str]:
    """All characters that are a letter with accents, and these letters."""
    found = {}
    for c in map(chr, range(0xC0, sys.maxunicode + 1)):
        base, *marks = unicodedata.normalize("NFD", c)
        if marks and all(map(unicodedata.combining, marks)):
            found[c] = base
    return "".join(found), "".join(found.values())


def plain_letters(col: Column | str) -> Column:
    """Text in lower case without accents, whether these are part of a character or follow it."""
    return F.lower(F.regexp_replace(F.translate(col, *_accented()), r"\p{M}+", ""))
