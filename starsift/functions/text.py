"""Text cleaning and style feature extraction for reviews.

Most reviews are plain ASCII, and Java's regular expressions slow down with every range in a
character class, so expensive Unicode handling is applied only to text that needs it.
"""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    translate,
    trim,
    unhex,
    when,
)

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

STYLE_FEATURES = (
    "text_length",
    "word_count",
    "exclamation_count",
    "uppercase_ratio",
    "has_url",
)

_NON_SPACE_RUN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"
_ASCII_NON_SPACE_RUN = f"[^{''.join(filter(str.isascii, WHITESPACE))}]+"
# Matches up to and including the next tag. Each match is anchored to the end of the previous one,
# so the search stops at the first unclosed `<` instead of restarting at every later one.
_UP_TO_TAG = r"\G((?:[^<]++|<>)*+)<[^>]++>"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_ascii(text: Column) -> Column:
    """Check whether the text contains only single-byte (ASCII) characters."""
    return length(text) == octet_length(text)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on whitespace, returning an empty array for null."""
    text = null_to_empty(text)
    return when(
        is_ascii(text), regexp_extract_all(text, lit(_ASCII_NON_SPACE_RUN), 0)
    ).otherwise(regexp_extract_all(text, lit(_NON_SPACE_RUN), 0))


def fingerprint(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to group or join on without shuffling the full text."""
    return unhex(sha2(text, 256))


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Map non-ASCII characters to the ASCII character in their NFD decomposition, if there is one.

    No decomposition contains more than one, and no such characters exist above U+2FFF.
    """
    bases = {
        character: unicodedata.normalize("NFD", character)
        .encode("ascii", "ignore")
        .decode()
        for character in map(chr, range(0x80, 0x3000))
    }
    return {character: base for character, base in bases.items() if base}


def fold_to_ascii(text: Column | str) -> Column:
    """Strip accents and remove characters that have no ASCII base character."""
    folding_map = _build_ascii_folding_map()
    unaccented = translate(text, "".join(folding_map), "".join(folding_map.values()))
    return regexp_replace(unaccented, r"\P{ASCII}+", "")


def _strip_html_tags(text: Column) -> Column:
    return regexp_replace(text, _UP_TO_TAG, "$1 ")


def clean_full(text: Column | str) -> Column:
    """Normalize text to a-z words separated by single spaces. Null becomes an empty string.

    Removes HTML tags and URLs first, then accents, then digits and punctuation.
    """
    text = null_to_empty(text)
    lowered = lower(text)
    has_markup = text.contains("<") | text.contains("://") | lowered.contains("www.")
    cleaned = _strip_html_tags(lowered)
    for pattern in (f"https?://{_NON_SPACE_RUN}", rf"www\.{_NON_SPACE_RUN}"):
        cleaned = regexp_replace(cleaned, pattern, " ")
    ascii_text = (
        when(~is_ascii(text), fold_to_ascii(cleaned))
        .when(has_markup, cleaned)
        .otherwise(lowered)
    )
    return trim(regexp_replace(ascii_text, "[^a-z]+", " "))


def clean_basic(text: Column | str) -> Column:
    """Lowercase text and replace HTML tags, URLs and all but a-z and ASCII whitespace with spaces.

    Unlike `clean_full`, this turns accented letters into spaces and preserves nulls and repeated
    whitespace.
    """
    cleaned = _strip_html_tags(lower(text))
    for pattern in (r"(?:https?://|www\.)\S+", r"[^a-z\s]"):
        cleaned = regexp_replace(cleaned, pattern, " ")
    return trim(cleaned)


def style_features(text: Column | str) -> dict[str, Column]:
    """Return the five style features by name. Use raw text, as cleaning removes these signals."""
    text = null_to_empty(text)
    letter_count = length(regexp_replace(text, r"\P{L}+", ""))
    uppercase_count = length(regexp_replace(text, r"\P{Lu}+", ""))
    has_scheme = text.contains("://") & text.rlike("(?iu)https?://")
    return {
        "text_length": length(text),
        "word_count": size(split_on_whitespace(text)),
        "exclamation_count": octet_length(text) - octet_length(replace(text, lit("!"))),
        "uppercase_ratio": uppercase_count / greatest(letter_count, lit(1)),
        "has_url": (has_scheme | lower(text).contains("www.")).cast("int"),
    }
