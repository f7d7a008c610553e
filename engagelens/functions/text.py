"""Comment text cleaning as native column expressions.

The rules run in a fixed order: reply prefix, emote tags, URLs, mentions,
whitespace, empty-to-null.  All of them are ``regexp_replace`` calls, so the
whole chain stays inside whole-stage code generation; no Python runs per row.

Java's ``\\s`` and ``\\w`` are ASCII-only, so the Unicode-aware classes are
spelled out: ``WS`` is exactly Unicode whitespace (tab to carriage return,
the file/group/record/unit separators, space, NEL and every ``Z`` category
character, e.g. U+00A0 and U+3000), and word characters are letters, digits
and underscore in any script.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, as a character class body and as a class.
_WS_BODY = r"\t-\r\x{1c}-\x{20}\x{85}\p{Z}"
WS = f"[{_WS_BODY}]"
NON_WS = f"[^{_WS_BODY}]"

# A leading reply prefix: 回复, optional space, @name, optional space, a colon
# of either width, and the space after it.
REPLY_PREFIX = rf"^回复{WS}*@[^{_WS_BODY}:：]+{WS}*[:：]{WS}*"
# A bracketed emote tag holding 1 to 15 characters other than brackets.
EMOTE_TAG = r"\[[^\[\]]{1,15}\]"
# A lower-case link start and everything up to the next whitespace.
URL = rf"(?:https?://|www\.){NON_WS}*"
# A mention: @ and up to 30 letters, digits, underscores or hyphens.
MENTION = r"@[\p{L}\p{N}_-]{1,30}"

MIN_LENGTH = 3
MAX_LENGTH = 500


def strip_reply_prefix(c: Column) -> Column:
    return F.regexp_replace(c, REPLY_PREFIX, "")


def strip_emote_tags(c: Column) -> Column:
    return F.regexp_replace(c, EMOTE_TAG, "")


def strip_urls(c: Column) -> Column:
    return F.regexp_replace(c, URL, "")


def strip_mentions(c: Column) -> Column:
    return F.regexp_replace(c, MENTION, "")


def collapse_whitespace(c: Column) -> Column:
    # Collapse first: Spark's trim removes only the space character, and after
    # collapsing every whitespace run at either end is a single space.
    return F.trim(F.regexp_replace(c, f"{WS}+", " "))


def empty_to_null(c: Column) -> Column:
    """Null for an empty string.

    ``nullif(c, '')`` would rewrite to ``if(c = '', null, c)`` and evaluate
    ``c`` (the whole cleaning chain) twice; this form references it once.
    """
    return F.try_element_at(F.array_remove(F.array(c), ""), F.lit(1))


def clean_text(c: Column | str) -> Column:
    """Apply every cleaning rule in order; null or empty results are null."""
    col = F.col(c) if isinstance(c, str) else c
    out = strip_reply_prefix(col)
    out = strip_emote_tags(out)
    out = strip_urls(out)
    out = strip_mentions(out)
    out = collapse_whitespace(out)
    return empty_to_null(out)


def passes_length(c: Column | str, lo: int = MIN_LENGTH, hi: int = MAX_LENGTH) -> Column:
    """True when the text has lo..hi code points, false otherwise (also for null)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.char_length(col).between(lo, hi), F.lit(False))


def trim_unicode(c: Column | str) -> Column:
    """Strip surrounding Unicode whitespace."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")
