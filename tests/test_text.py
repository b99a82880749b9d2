import re
import sys
import time
import unicodedata
from itertools import product

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starsift.functions import spam, text
from starsift.functions.labels import assign_label
from starsift.functions.terms import tokenize_clean_text, tokenize
from starsift.operators.vocabulary import count_terms
from starsift.sources.tables import create_local_df
from tests import plain_python

# Synthetic edge-case review fragments: markup, URLs, unusual whitespace, ligatures, non-Latin scripts.
FRAGMENTS = [
    *"<>!$ \n\t\r\x1c\x85\xa0 ​　aZ_7éßİıſKΣσﬁ™²٥’≠́ัＷ袋🎿",
    *[
        "http://",
        "HTTPS://",
        "www.",
        "WWW.",
        "<br/>",
        "!!!",
        "abcde",
        "Buy NOW",
        "cliquez ici",
    ],
    *["contact me", "a fairly long opinion "],
]
EDGE_CASE_TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    min_size=60,
    max_size=60,
)


def evaluate(spark, texts, *columns):
    rows = (
        create_local_df(spark, [(value,) for value in texts], "text string")
        .select(*columns)
        .collect()
    )
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def test_clean_full_normalizes_to_lowercase_ascii_words(spark):
    cases = {
        None: "",
        "   SOLID  tent ": "solid tent",
        "Déçu, tissu <b>très</b> léger !!!": "decu tissu tres leger",
        "see http://shop.example/a?b now or WWW.shop.example": "see now or",
        "don’t split\xa0here": "dont splithere",
        "a <multi\nline> tag, &amp; 3 < 4": "a tag amp",
        "www.http://x y": "www y",
    }
    assert evaluate(spark, cases, text.clean_full("text")) == list(cases.values())


def test_clean_basic_keeps_whitespace_and_replaces_accented_letters_with_spaces(spark):
    cases = {
        None: None,
        " Été\n\nOK! ": "t \n\nok",
        "<p>a</p>www.b.example\tc": "a  \tc",
    }
    assert evaluate(spark, cases, text.clean_basic("text")) == list(cases.values())


def test_tag_removal_handles_all_bracket_combinations(spark):
    texts = ["www." + "".join(characters) for characters in product("<>a ", repeat=6)]
    expected = texts
    for pattern in ("<[^>]+>", r"www\.\S+", "[^a-z ]"):
        expected = [re.sub(pattern, " ", value) for value in expected]
    assert evaluate(spark, texts, text.clean_basic("text")) == [
        value.strip() for value in expected
    ]
    assert evaluate(spark, texts, text.clean_full("text")) == list(
        map(plain_python.clean, texts)
    )


def test_unclosed_tags_are_cleaned_in_linear_time(spark):
    texts = [f"a<b>c{brackets * 100_000}" for brackets in ("<", "<>")]
    start_time = time.monotonic()
    for clean in (text.clean_full, text.clean_basic):
        assert evaluate(spark, texts, clean("text")) == ["a c", "a c"]
    assert time.monotonic() - start_time < 8


def test_ascii_folding_matches_nfd_for_all_decomposable_characters(spark):
    characters = [
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.decomposition(c)
    ]
    expected = [
        "".join(filter(str.isascii, unicodedata.normalize("NFD", c)))
        for c in characters
    ]
    assert evaluate(spark, characters, text.fold_to_ascii("text")) == expected


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(texts=EDGE_CASE_TEXTS)
def test_expressions_match_python_reference(spark, texts):
    columns = [
        text.clean_full("text"),
        text.strip(text.null_to_empty("text")),
        tokenize("text"),
        tokenize_clean_text(text.clean_full("text")),
        *text.style_features("text").values(),
        *(spam.is_spam("text", lit(False), rule_set) for rule_set in spam.RULE_SETS),
    ]
    assert evaluate(spark, texts, *columns) == [
        (
            plain_python.clean(value),
            (value or "").strip(),
            plain_python.tokens(value),
            plain_python.tokens(plain_python.clean(value)),
            *plain_python.style_features(value),
            *(
                plain_python.is_spam(value, False, rule_set)
                for rule_set in spam.RULE_SETS
            ),
        )
        for value in texts
    ]


def test_spam_rule_sets_get_stricter_from_preprocessing_to_serving(spark):
    padding = " and so on and so on and on"
    cases = {
        "wow!!!" + padding: (False, False, False),
        "wow!!!!" + padding: (True, True, True),
        "waterproof" + padding: (True, True, True),
        "$٥" + padding: (True, True, True),
        "buy  now" + padding: (False, False, False),
        "Message ME" + padding: (False, True, True),
        "cliquez İcı" + padding: (False, False, True),
        "　 too short " + " " * 20: (True, True, True),
    }
    flags = (spam.is_spam("text", lit(False), rule_set) for rule_set in spam.RULE_SETS)
    assert evaluate(spark, cases, *flags) == list(cases.values())


def test_spam_label_overrides_rating_unless_purchase_is_verified(spark):
    rows = [(rating, True) for rating in range(1, 6)] + [
        (5, False),
        (5, None),
        (None, True),
    ]
    labeled_df = create_local_df(spark, rows, "rating int, verified boolean").select(
        assign_label(lit("Visit www.shop.example today"), col("rating"), "verified")
    )
    assert [label for (label,) in labeled_df.collect()] == [
        *["NEGATIF", "NEGATIF", "NEUTRE", "POSITIF", "POSITIF"],
        *["SPAM", "POSITIF", "NEUTRE"],
    ]


def test_count_terms_counts_overlapping_bigrams_across_dropped_tokens(spark):
    reviews_df = create_local_df(
        spark, [("so so, a SO ﬁne",), ("x",), (None,)], "text string"
    )
    assert dict(count_terms(reviews_df, tokenize("text")).collect()) == {
        "so": 3,
        "fine": 1,
        "so so": 2,
        "so fine": 1,
    }
