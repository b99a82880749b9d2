"""Rule-based spam detection for promotional and low-effort reviews."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, lower, translate, when

from starsift.functions.text import is_ascii, null_to_empty, strip

SHORT_TEXT_LENGTH = 20

# Spam indicators, matched against case-folded text: PHRASES as substrings, PATTERNS as regexes.
PHRASES = {
    "http": ["http://", "https://"],
    "www": ["www."],
    "click_here": ["click here"],
    "buy_now": ["buy now"],
    "discount_code": ["discount code"],
    "promo_code": ["promo code"],
    "free_shipping": ["free shipping"],
    "limited_offer": ["limited offer"],
    "contact_me": ["contact me"],
    "message_me": ["message me"],
    "cliquez_ici": ["cliquez ici"],
    "exclamations": ["!!!!"],
}
PATTERNS = {"dollar_amount": r"\$\p{Nd}", "letter_run": "[a-z]{10}"}
RULES = (*PHRASES, *PATTERNS)

# Rules applied at each pipeline stage. Each set is a superset of the previous one.
RULE_SETS = {
    "preprocess": [
        name
        for name in RULES
        if name not in ("contact_me", "message_me", "cliquez_ici")
    ],
    "ingest": [name for name in RULES if name != "cliquez_ici"],
    "serving": list(RULES),
}

# Dotted and dotless I, long s and the Kelvin sign: the non-ASCII case variants of ASCII letters.
_CASE_VARIANTS = {"İ": "i", "ı": "i", "ſ": "s", "K": "k"}


def fold_case(text: Column | str) -> Column:
    """Case-fold text for rule matching, treating null as an empty string."""
    text = null_to_empty(text)
    folded = translate(text, "".join(_CASE_VARIANTS), "".join(_CASE_VARIANTS.values()))
    return lower(when(is_ascii(text), text).otherwise(folded))


def is_short(text: Column | str) -> Column:
    """Check whether the trimmed text is shorter than `SHORT_TEXT_LENGTH`."""
    return length(strip(null_to_empty(text))) < SHORT_TEXT_LENGTH


def is_verified(verified: Column | str) -> Column:
    """Return the verified-purchase flag, defaulting to true when the source has none."""
    return coalesce(verified, lit(True))


def matches_rule(folded_text: Column, rule: str) -> Column:
    """Check whether text normalized by `fold_case` matches the given rule."""
    if rule in PATTERNS:
        return folded_text.rlike(PATTERNS[rule])
    return reduce(or_, map(folded_text.contains, PHRASES[rule]))


def is_spam(text: Column | str, verified: Column | str, rule_set: str) -> Column:
    """Flag unverified reviews that are too short or match any rule in `rule_set`."""
    rules = RULE_SETS[rule_set]
    phrases = (re.escape(phrase) for rule in rules for phrase in PHRASES.get(rule, ()))
    spam_pattern = "|".join(
        [*phrases, *(PATTERNS[rule] for rule in rules if rule in PATTERNS)]
    )
    return when(is_verified(verified), False).otherwise(
        is_short(text) | fold_case(text).rlike(spam_pattern)
    )
