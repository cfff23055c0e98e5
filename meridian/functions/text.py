"""Text patterns (Java regular-expression syntax) and token expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anonymisation markers left in social posts by the data provider; case-sensitive, no word boundary.
RX_MARKER = "ADDRESS|Name|INTERNET|twit_hndl_?|PHONE"
# A hashtag: '#', at most one white-space character, then the tag (Unicode letters, digits, underscore).
RX_HASHTAG = r"#\s?([\p{L}\p{Nd}_]+)"
# Separators for word pieces: every run of characters that are not Unicode letters or digits.
RX_NON_ALNUM = r"[^\p{L}\p{Nd}]+"
# Corpus cleaning: shortest markup span, Unicode decimal digits and tabs, ASCII punctuation.
RX_CORPUS = r"<.*?>|[\p{Nd}\t]|\p{Punct}"
# The final word of a street name, with an optional trailing dot.
RX_STREET_TYPE = r"\b\S+\.?$"
# Characters that make a map tag key unusable.
RX_BAD_KEY = "[=+/&<>;'\"?%#$@,. \\t\\r\\n]"
# Job titles that look like data-analyst work.
RX_ANALYST_TITLE = "(?i)data|analyst"
# Trailing and leading white space (Unicode aware), which `trim` does not fully cover.
RX_OUTER_SPACE = r"(?U)^\s+|\s+$"


def alnum_pieces(text: Column) -> Column:
    """Lower-cased pieces of text split at every non letter-or-digit run, empties dropped."""
    return F.filter(F.split(F.lower(text), RX_NON_ALNUM), lambda p: p != F.lit(""))


def whitespace_words(text: Column) -> Column:
    """Pieces of text split at runs of white space, empties dropped."""
    return F.filter(F.split(text, r"\s+"), lambda p: p != F.lit(""))


def strip_outer_space(text: Column) -> Column:
    return F.regexp_replace(text, RX_OUTER_SPACE, "")
