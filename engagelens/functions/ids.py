"""Identifier handling: decimal ids, request parsing, pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagelens.functions.text import trim_unicode

# A video id: 'BV' followed by ten ASCII letters or digits (case-sensitive).
BVID_PATTERN = r"BV[A-Za-z0-9]{10}"


def decimal_id(c: Column | str) -> Column:
    """A decimal 64-bit integer read from text, null for anything else.

    Pseudonymous ids (for example 'U_' + hex) are not numbers and give null;
    values outside the 64-bit range give null as well.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast("bigint"))


def parse_bvid(c: Column | str) -> Column:
    """The first video id in a request text (a bare id, a link, id + junk).

    A text that is exactly an id yields it; otherwise the first 12-character
    run 'BV' + 10 alphanumerics anywhere in it, so longer runs give their
    first 12 characters.  No id gives null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_substr(trim_unicode(col), F.lit(BVID_PATTERN))


def pseudonym(prefix: str, c: Column | str, salt: str = "", length: int = 8) -> Column:
    """prefix + the first ``length`` hex digits of SHA-256(salt + decimal id)."""
    col = F.col(c) if isinstance(c, str) else c
    digest = F.sha2(F.concat(F.lit(salt), col.cast("string")), 256)
    return F.when(col.isNotNull(), F.concat(F.lit(prefix), F.substring(digest, 1, length)))
