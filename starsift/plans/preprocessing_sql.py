"""DuckDB SQL equivalents of the plans in `starsift.plans.preprocessing`."""

from starsift.plans.ingestion_sql import LABELLED_REVIEWS
from starsift.plans.shared_sql import cleaned, replace_all, style_columns

CLEAN_TEXTS = f"SELECT review_id, {cleaned('text')} AS clean_text FROM raw_reviews"

TEXT_FEATURES = f"SELECT review_id, {style_columns('text')} FROM raw_reviews"

# Unicode lower-cases the dotted capital I to an i and a combining dot; DuckDB drops the dot.
_LOWERCASE_TEXT = "lower(replace(text, chr(304), 'i' || chr(775)))"
_TEXT_WITHOUT_TAGS_OR_URLS = replace_all(
    replace_all(_LOWERCASE_TEXT, "<[^>]+>"), r"(https?://|www\.)[^\t-\r ]+"
)
_LETTERS_AND_SPACE = replace_all(_TEXT_WITHOUT_TAGS_OR_URLS, r"[^a-z\t-\r ]")

# The next two queries omit the `split` column because train/test assignment is random.
BASIC_CLEANED_REVIEWS = f"""
    SELECT * FROM (
        SELECT review_id, trim({_LETTERS_AND_SPACE}, ' ') AS text, label FROM ({LABELLED_REVIEWS})
    )
    WHERE length(text) >= 10"""

FULLY_CLEANED_REVIEWS = f"""
    SELECT * EXCLUDE (text, clean_text), clean_text AS text
    FROM ({LABELLED_REVIEWS})
    JOIN ({CLEAN_TEXTS}) USING (review_id) JOIN ({TEXT_FEATURES}) USING (review_id)
    WHERE length(clean_text) >= 10"""

FILTER_OUTCOME_COUNTS = f"""
    WITH judged AS (
        SELECT review_id,
            CASE WHEN text IS NULL OR rating IS NULL OR isnan(rating) THEN 'missing_value'
                 WHEN rating < 1 OR rating >= 6 THEN 'bad_rating'
                 WHEN length(text) < 10 THEN 'short_text'
                 WHEN length({cleaned("text")}) < 10 THEN 'short_after_cleaning'
                 ELSE 'kept' END AS outcome
        FROM raw_reviews
    )
    SELECT outcome, count(review_id) AS reviews,
        reviews / greatest((SELECT count(*) FROM raw_reviews), 1) AS share
    FROM unnest(['missing_value', 'bad_rating', 'short_text', 'short_after_cleaning', 'kept'])
        AS outcomes(outcome)
    LEFT JOIN judged USING (outcome) GROUP BY outcome"""

SPLIT_CLASS_BALANCE = f"""
    WITH sizes AS (
        SELECT label, count(*) AS size, sum(count(*)) OVER () AS n, 4 * n // 5 AS t
        FROM ({FULLY_CLEANED_REVIEWS}) GROUP BY label
    ),
    quotas AS (
        SELECT *, size * t // n + (
            row_number() OVER (ORDER BY size * t % n DESC, label) <= t - sum(size * t // n) OVER ()
        )::INT AS quota
        FROM sizes
    )
    SELECT 'train' AS split, label, quota::BIGINT AS reviews, quota / t AS share FROM quotas
    UNION ALL
    SELECT 'test', label, (size - quota)::BIGINT, (size - quota) / (n - t) FROM quotas"""

CLEANING_PROFILE_DIFFERENCES = f"""
    SELECT label, count(*) AS reviews,
        count(*) FILTER (length(light) >= 10 AND length(thorough) < 10) AS only_basic_keeps,
        count(*) FILTER (length(light) < 10 AND length(thorough) >= 10) AS only_full_keeps,
        count(*) FILTER (trim({replace_all("light", "[^a-z]+")}) <> thorough) AS words_differ
    FROM (
        SELECT label, trim({_LETTERS_AND_SPACE}, ' ') AS light, {cleaned("text")} AS thorough
        FROM ({LABELLED_REVIEWS})
    )
    GROUP BY label"""
