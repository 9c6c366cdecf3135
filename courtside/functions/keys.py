"""Key cleaning: the column expressions that turn raw player and team strings
from every feed into the keys the feeds are joined on.

All of them are native Spark expressions (translate, regexp_replace, lower), so
they run inside whole-stage codegen on the executors; no Python per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that Unicode decomposition does not reduce to a base letter, with the
# base letter each one folds to.
_EXTRA_FOLDS = {"đ": "d", "Đ": "D", "ł": "l", "Ł": "L", "ø": "o", "Ø": "O"}


def _latin_fold_table() -> tuple[str, str]:
    """Build the accent-folding table by rule: every Latin letter from U+00C0 to
    U+024F and from U+1E00 to U+1EFF whose canonical decomposition starts with an ASCII letter folds to
    that letter, plus the few letters listed in ``_EXTRA_FOLDS``."""
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    for ch, base in _EXTRA_FOLDS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _latin_fold_table()

# White space as the feeds use it: ASCII white space plus the non-breaking space.
_WS = "[\\s\\u00A0]"

# A name that needs nothing but lower case, as most do.
_CLEAN_NAME = "^[A-Za-z.'-]+(?: [A-Za-z.'-]+)*\\z"


def fold_accents(col: Column) -> Column:
    """Accented letters as plain ones, whether the accent is part of the letter or a mark after it."""
    return F.regexp_replace(F.translate(col, FOLD_FROM, FOLD_TO), "[\\u0300-\\u036F]", "")


def clean_player_name(col: Column | str) -> Column:
    """Player name before alias lookup: accents folded, everything from the
    first ' (' cut (so '(TW)' tags vanish), outer white space trimmed, inner
    runs of white space made one space, lower case."""
    raw = F.col(col) if isinstance(col, str) else col
    c = fold_accents(raw)
    c = F.substring_index(c, " (", 1)
    c = F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")
    c = F.regexp_replace(c, f"{_WS}+", " ")
    return F.when(raw.rlike(_CLEAN_NAME), F.lower(raw)).otherwise(F.lower(c))


def clean_team_code(col: Column | str) -> Column:
    """Team string before alias lookup: white space trimmed, a leading venue
    prefix ('@ ', 'vs. ', 'vs ', 'at ', any case) removed, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")
    c = F.regexp_replace(c, "(?i)^(@ |vs\\. |vs |at )", "")
    return F.lower(c)


def squash_space(col: Column | str) -> Column:
    """Trim tabs, newlines and non-breaking spaces as well as blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")
