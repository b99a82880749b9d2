"""DuckDB SQL equivalents of the plans in `starsift.plans.ingestion`."""

from starsift.plans.shared_sql import strip_whitespace

_RULE_MATCHES = rf"""
    SELECT review_id, coalesce(verified_purchase, true) AS verified,
        contains(folded, 'http://') OR contains(folded, 'https://') AS http,
        contains(folded, 'www.') AS www,
        contains(folded, 'click here') AS click_here,
        contains(folded, 'buy now') AS buy_now,
        contains(folded, 'discount code') AS discount_code,
        contains(folded, 'promo code') AS promo_code,
        contains(folded, 'free shipping') AS free_shipping,
        contains(folded, 'limited offer') AS limited_offer,
        contains(folded, 'contact me') AS contact_me,
        contains(folded, 'message me') AS message_me,
        contains(folded, 'cliquez ici') AS cliquez_ici,
        regexp_matches(folded, '\$\p{{Nd}}') AS dollar_amount,
        contains(folded, '!!!!') AS exclamations,
        regexp_matches(folded, '[a-z]{{10}}') AS letter_run,
        length({strip_whitespace("folded")}) < 20 AS short_text
    FROM (SELECT *, translate(lower(coalesce(text, '')), 'ıſ', 'is') AS folded FROM raw_reviews)"""

SPAM_RULE_FLAGS = f"""
    SELECT review_id,
        NOT verified AND (short_text OR http OR www OR click_here OR buy_now OR discount_code
            OR promo_code OR free_shipping OR limited_offer OR dollar_amount OR exclamations
            OR letter_run) AS spam_preprocess,
        spam_preprocess OR NOT verified AND (contact_me OR message_me) AS spam_ingest,
        spam_ingest OR NOT verified AND cliquez_ici AS spam_serving
    FROM ({_RULE_MATCHES})"""

SPAM_RULE_HITS = f"""
    WITH hits AS (
        SELECT *, sum(hit::INT) OVER (PARTITION BY review_id) AS rules_met
        FROM (
            UNPIVOT ({_RULE_MATCHES}) ON COLUMNS(* EXCLUDE (review_id, verified))
            INTO NAME rule_name VALUE hit
        )
    )
    SELECT rule_name, count(*) FILTER (hit) AS matches,
        count(*) FILTER (hit AND NOT verified) AS unverified_matches,
        count(*) FILTER (hit AND NOT verified AND rules_met = 1) AS sole_matches
    FROM hits GROUP BY ALL"""

LABELLED_REVIEWS = f"""
    SELECT review_id, text, floor(stars)::INT AS rating,
        coalesce(verified_purchase, true) AS verified_purchase,
        CASE WHEN spam_ingest THEN 'SPAM' WHEN stars < 3 THEN 'NEGATIF'
             WHEN stars < 4 THEN 'NEUTRE' ELSE 'POSITIF' END AS label
    FROM (SELECT review_id, text, rating AS stars, verified_purchase FROM raw_reviews)
    JOIN ({SPAM_RULE_FLAGS}) USING (review_id)
    WHERE length(text) >= 10 AND stars >= 1 AND stars < 6"""

LABEL_RATING_DISTRIBUTION = f"""
    WITH cells AS (
        SELECT label, rating, count(*) AS reviews FROM ({LABELLED_REVIEWS}) GROUP BY ALL
    )
    SELECT *, (sum(reviews) OVER (PARTITION BY label))::BIGINT AS label_reviews,
        (sum(reviews) OVER (PARTITION BY rating))::BIGINT AS rating_reviews,
        round_even(1000 * label_reviews / sum(reviews) OVER (), 0) / 10 AS label_pct
    FROM cells"""

_EXPORT_OBJECTS = """
    SELECT line_id, export_name,
        CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END
            AS object
    FROM review_exports"""

EXPORT_LAYOUTS = f"""
    WITH exports AS (
        SELECT export_name, count(*) AS total_lines, count(*) - count(object) AS malformed_lines,
            flatten(list(coalesce(json_keys(object), []) ORDER BY line_id)) AS fields
        FROM ({_EXPORT_OBJECTS}) GROUP BY ALL
    )
    SELECT export_name,
        CASE WHEN 'text' IN fields THEN 'text' WHEN 'reviewText' IN fields THEN 'reviewText'
             ELSE list_filter(fields, lambda f: regexp_matches(lower(f), 'text|review'))[1]
        END AS text_field,
        CASE WHEN 'rating' IN fields THEN 'rating' WHEN 'overall' IN fields THEN 'overall'
        END AS rating_field,
        CASE WHEN 'verified_purchase' IN fields THEN 'verified_purchase'
             WHEN 'verified' IN fields THEN 'verified' END AS verified_field,
        text_field || rating_field IS NOT NULL AS usable, total_lines, malformed_lines
    FROM exports"""

EXPORT_LINE_OUTCOMES = f"""
    WITH raw_reviews AS (
        SELECT line_id AS review_id, export_name, usable, object,
            CASE WHEN json_type(object, '/' || text_field) = 'VARCHAR'
                 THEN json_extract_string(object, '/' || text_field) END AS text,
            CASE WHEN json_type(object, '/' || rating_field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN json_extract(object, '/' || rating_field)::DOUBLE END AS rating,
            CASE WHEN json_type(object, '/' || verified_field) = 'BOOLEAN'
                 THEN json_extract(object, '/' || verified_field)::BOOLEAN END AS verified_purchase
        FROM ({_EXPORT_OBJECTS}) JOIN ({EXPORT_LAYOUTS}) USING (export_name)
    )
    SELECT review_id AS line_id, export_name,
        CASE WHEN NOT usable THEN 'unusable_export' WHEN object IS NULL THEN 'malformed'
             WHEN line.text IS NULL OR line.rating IS NULL THEN 'missing_value'
             WHEN line.rating < 1 OR line.rating >= 6 THEN 'bad_rating'
             WHEN length(line.text) < 10 THEN 'short_text' ELSE 'kept' END AS outcome,
        kept.* EXCLUDE (review_id)
    FROM raw_reviews AS line LEFT JOIN ({LABELLED_REVIEWS}) AS kept USING (review_id)"""
