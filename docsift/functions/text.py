"""Text expressions shared by every operator: white space, tokens and stripping.

White space is exactly the set of 29 characters that Python's ``str.split`` and
``str.strip`` treat as white space, so that tokens and stripped values agree with
the per-row helpers that run inside Python tasks (chunker, encoders).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space code points of Python's str.split(): tab, line feed, vertical
# tab, form feed, carriage return, space, U+001C..U+001F, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.  Written with \x{...}
# escapes, which both Java regular expressions and RE2 accept.
WS_CLASS_BODY = (
    r"\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS = "[" + WS_CLASS_BODY + "]"
NON_WS = "[^" + WS_CLASS_BODY + "]"

# The same set as a Python regular expression, for helpers running in tasks.
PY_WS_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
PY_TOKEN_RE = re.compile("[^" + re.escape(PY_WS_CHARS) + "]+")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: str | Column) -> Column:
    """Lower-cased tokens split at runs of white space; punctuation stays attached.

    Null or empty text gives an empty array, so that token counts of empty
    chunks are 0 rather than null.  Every character is lower-cased by itself: a capital sigma
    becomes the same letter at the end of a word as elsewhere.
    """
    plain = F.replace(F.coalesce(_col(text), F.lit("")), F.lit("\u03a3"), F.lit("\u03c3"))
    # splitting takes a quarter of the time of extracting every token by a pattern
    return F.array_remove(F.split(F.lower(plain), WS + "+"), "")


def strip_ws(text: str | Column) -> Column:
    """Remove white space from both ends, as Python's ``str.strip()`` does."""
    return F.regexp_replace(_col(text), F.lit("^" + WS + "+|" + WS + "+$"), "")


def norm_text(text: str | Column) -> Column:
    """Stripped and lower-cased text, used for case-free comparisons."""
    return F.lower(strip_ws(text))


def py_tokenize(text: str | None) -> list[str]:
    """Python form of :func:`tokenize`, for helpers that run inside tasks."""
    if not text:
        return []
    return PY_TOKEN_RE.findall(text.replace("\u03a3", "\u03c3").lower())
