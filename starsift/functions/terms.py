"""Unigram and bigram extraction for TF-IDF models."""

import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
    zip_with,
)

from starsift.functions.text import is_ascii, null_to_empty


@cache
def _combining_mark_pattern() -> str:
    """Build a regex for a character with a non-zero combining class. None exist above U+1FFFF."""
    runs = groupby(
        range(0x20000), key=lambda codepoint: unicodedata.combining(chr(codepoint)) > 0
    )
    ranges = (list(codepoints) for is_combining, codepoints in runs if is_combining)
    char_class = "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in ranges)
    return rf"(?=[^\p{{ASCII}}\p{{L}}])[{char_class}]"


def _normalize_nfkd(text: Column) -> Column:
    """Apply NFKD normalization using Spark's bundled ICU, as there is no built-in function."""
    return java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )


def tokenize(text: Column | str) -> Column:
    """Extract lowercase, unaccented tokens of two or more letters, numbers or underscores."""
    text = null_to_empty(text)
    lowered = lower(text)
    unaccented = regexp_replace(_normalize_nfkd(lowered), _combining_mark_pattern(), "")
    return when(
        is_ascii(text), regexp_extract_all(lowered, lit(r"\w{2,}"), 0)
    ).otherwise(regexp_extract_all(unaccented, lit(r"[\p{L}\p{N}_]{2,}"), 0))


def tokenize_clean_text(clean_text: Column | str) -> Column:
    """Tokenize fully cleaned text. Equivalent to `tokenize` on such input, but faster."""
    return regexp_extract_all(clean_text, lit("[a-z]{2,}"), 0)


def with_bigrams(tokens_col: str) -> Column:
    """Return the tokens in `tokens_col` followed by their space-joined bigrams."""
    num_bigrams = greatest(size(tokens_col) - 1, lit(0))
    bigrams = zip_with(
        F.slice(tokens_col, 1, num_bigrams),
        F.slice(tokens_col, 2, num_bigrams),
        lambda first, second: concat(first, lit(" "), second),
    )
    return concat(tokens_col, bigrams)
