"""DuckDB SQL equivalents of the plans in `starsift.plans.drift`."""

from starsift.plans.shared_sql import (
    CLASS_LIST,
    clean_term_counts,
    cleaned,
    label_shifts,
    style_columns,
)

_CLASS_SCORES = ", ".join(
    f"""coalesce(sum(value * {weight}) / sqrt(sum(value ** 2)), 0)
        + coalesce((SELECT {weight} FROM model_terms WHERE term = '<bias>'), 0)"""
    for weight in ("w_negatif", "w_neutre", "w_positif", "w_spam")
)

DRIFT_INPUTS = f"""
    WITH weighted AS (
        SELECT *, (1 + ln(occurrences)) * idf AS value
        FROM ({clean_term_counts("labeled_reviews")}) JOIN model_terms USING (term)
    ),
    scored AS (
        SELECT review_id, [{_CLASS_SCORES}] AS scores
        FROM labeled_reviews LEFT JOIN weighted USING (review_id) GROUP BY review_id
    )
    SELECT review_id, dataset, {style_columns("text")},
        round(1 / list_sum(list_transform(scores, lambda s: exp(s - list_max(scores)))), 4)
            AS confidence,
        list_position({CLASS_LIST}, label) - 1 AS label_code,
        list_position(scores, list_max(scores)) - 1 AS prediction_code
    FROM labeled_reviews JOIN scored USING (review_id)"""


def _comparison_sql(current_sql: str) -> str:
    """Build SQL that adds reference rows to each period of a (period, review_id) query."""
    return f"""
        SELECT period, review_id, false AS is_reference FROM ({current_sql})
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT period) FROM ({current_sql}))), review_id, true
        FROM labeled_reviews WHERE dataset = 'train'"""


def _training_comparison_sql(dataset: str) -> str:
    return f"""
        SELECT 0 AS period, review_id, dataset = 'train' AS is_reference
        FROM labeled_reviews WHERE dataset IN ('train', '{dataset}')"""


def _chi_square_tail_sql(statistic: str, degrees_of_freedom: str) -> str:
    """Build SQL for the chi-square survival function.

    Computed as one minus the power series of the regularized lower incomplete gamma function.
    """
    x = f"({statistic} / 2)"
    a = f"({degrees_of_freedom} / 2)"
    term = f"exp(({a} + i) * ln({x}) - {x} - lgamma({a} + i + 1))"
    return f"""CASE WHEN {x} = 0 THEN 1 WHEN {x} > 100 THEN 0
        ELSE 1 - list_sum(list_transform(range(400), lambda i: {term})) END"""


def _drift_statistics_sql(inputs_sql: str, comparison_sql: str) -> str:
    return f"""
        WITH inputs AS (SELECT * EXCLUDE (dataset) FROM ({inputs_sql})),
        cells AS (
            SELECT *, bool_and(value IS NOT NULL) OVER (PARTITION BY review_id) AS complete
            FROM inputs
            UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (review_id))))
        ),
        counts AS (
            SELECT period, column_name, value,
                count(*) FILTER (is_reference) AS all_a, count(*) - all_a AS all_b,
                count(*) FILTER (complete AND is_reference) AS a,
                count(*) FILTER (complete) - a AS b
            FROM cells JOIN ({comparison_sql}) USING (review_id) GROUP BY period, column_name, value
        ),
        totals AS (
            SELECT period, column_name, sum(a)::DOUBLE AS n, sum(b)::DOUBLE AS m,
                sum(all_a)::BIGINT AS n_reference, sum(all_b)::BIGINT AS n_current,
                count(value) FILTER (all_a > 0) AS reference_values, sum(a * value) / n AS mean
            FROM counts GROUP BY period, column_name HAVING n > 0 AND m > 0
        ),
        steps AS (
            SELECT *, a / n AS p, b / m AS q, abs(sum(a) OVER up / n - sum(b) OVER up / m) AS gap,
                lead(value) OVER up - value AS width
            FROM counts JOIN totals USING (period, column_name) WHERE a + b > 0
            WINDOW up AS (PARTITION BY period, column_name ORDER BY value)
        ),
        sums AS (
            SELECT period, column_name, n, n_reference, n_current, reference_values,
                count(*)::INT AS categories, coalesce(sum(gap * width), 0) AS wasserstein,
                sqrt(sum(p * (value - mean) ** 2)) AS deviation, max(gap) AS ks_statistic,
                sqrt(n * m / (n + m)) AS e, (e + 0.12 + 0.11 / e) * ks_statistic AS scaled,
                sqrt(greatest(0, sum(
                    if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)
                )) / 2) AS jensen_shannon,
                min(a) AS rarest, sum((b - p * m) ** 2 / nullif(p * m, 0)) AS chi_square,
                max(a + b) / (n + m) AS pooled,
                ks_statistic ** 2 / nullif(pooled * (1 - pooled) * (1 / n + 1 / m), 0) AS z_squared
            FROM steps GROUP BY period, column_name, n, m, n_reference, n_current, reference_values
        ),
        tails AS (
            SELECT *,
                if(scaled < 0.2, 1, 2 * list_sum(list_transform(
                    range(1, 101), lambda j: (-1) ** (j - 1) * exp(-2 * (j * scaled) ** 2)
                ))) AS ks_tail,
                CASE WHEN categories = 1 THEN 1
                     WHEN categories = 2 THEN {_chi_square_tail_sql("z_squared", "1")}
                     WHEN rarest = 0 THEN 0
                     ELSE {_chi_square_tail_sql("chi_square", "(categories - 1)")} END AS tail
            FROM sums
        )
        SELECT *, wasserstein / greatest(deviation, 0.001) AS wasserstein_normed,
            if(ks_tail < 1e-9, 0, ks_tail) AS ks_p_value, if(tail < 1e-9, 0, tail) AS p_value
        FROM tails"""


def _drift_tests_sql(inputs_sql: str, comparison_sql: str) -> str:
    return f"""
        WITH tested AS (
            SELECT *,
                CASE WHEN n > 1000 THEN if(categories > 5, 'wasserstein', 'jensen_shannon')
                     WHEN categories > 5 THEN 'ks' WHEN categories > 2 THEN 'chi_square' ELSE 'z'
                END AS test_name,
                CASE test_name WHEN 'wasserstein' THEN wasserstein_normed
                     WHEN 'jensen_shannon' THEN jensen_shannon WHEN 'ks' THEN ks_p_value
                     ELSE p_value END AS score,
                if(n > 1000, score >= 0.1, score < 0.05) AS drifted
            FROM ({_drift_statistics_sql(inputs_sql, comparison_sql)})
            WHERE column_name NOT IN ('confidence', 'prediction_code') OR reference_values > 1
        )
        SELECT period, column_name, test_name, score, drifted,
            avg(drifted::INT) OVER (PARTITION BY period) AS drift_score,
            drift_score > 0.1 AS drift_detected, n_reference, n_current
        FROM tested"""


def _label_shifts_sql(comparison_sql: str) -> str:
    counts_sql = f"""(
        SELECT period, label, count(*) FILTER (is_reference) AS a, count(*) - a AS b
        FROM labeled_reviews JOIN ({comparison_sql}) USING (review_id)
        WHERE label IS NOT NULL GROUP BY period, label
    )"""
    return label_shifts(counts_sql)


_RECENT_COMPARISON = _training_comparison_sql("recent")
_FROM_DATED_REVIEWS = (
    "FROM labeled_reviews WHERE dataset = 'recent' AND reviewed_at IS NOT NULL"
)
_DAILY_COMPARISON = _comparison_sql(
    f"SELECT reviewed_at::DATE AS period, review_id {_FROM_DATED_REVIEWS}"
)
_LATEST_WINDOW_COMPARISON = _comparison_sql(
    f"SELECT 0 AS period, review_id {_FROM_DATED_REVIEWS} ORDER BY reviewed_at DESC, review_id DESC LIMIT 1000"
)
_TEXT_ONLY_INPUTS = f"""
    SELECT review_id, dataset, length(clean) AS text_length,
        len(string_split(clean, ' ')) AS word_count,
        list_position({CLASS_LIST}, label) - 1 AS label_code
    FROM (SELECT *, nullif({cleaned("text")}, '') AS clean FROM labeled_reviews)"""

NUMERIC_DRIFT = f"""
    SELECT column_name, wasserstein, wasserstein_normed, ks_statistic, ks_p_value
    FROM ({_drift_statistics_sql(DRIFT_INPUTS, _RECENT_COMPARISON)})
    WHERE column_name NOT IN ('has_url', 'label_code', 'prediction_code')"""

CATEGORICAL_DRIFT = f"""
    SELECT column_name, categories, jensen_shannon, p_value
    FROM ({_drift_statistics_sql(DRIFT_INPUTS, _RECENT_COMPARISON)})
    WHERE column_name IN ('has_url', 'label_code', 'prediction_code')"""

DRIFT_REPORT = f"SELECT * EXCLUDE (period) FROM ({_drift_tests_sql(DRIFT_INPUTS, _RECENT_COMPARISON)})"

LATEST_WINDOW_DRIFT = f"SELECT * EXCLUDE (period) FROM ({_drift_tests_sql(DRIFT_INPUTS, _LATEST_WINDOW_COMPARISON)})"

TEXT_ONLY_DRIFT = f"""
    SELECT * EXCLUDE (period) FROM ({_drift_tests_sql(_TEXT_ONLY_INPUTS, _training_comparison_sql("test"))})"""

LABEL_DRIFT = (
    f"SELECT * EXCLUDE (period, b) FROM ({_label_shifts_sql(_RECENT_COMPARISON)})"
)

DRIFT_HISTORY = f"""
    SELECT period AS review_date, * EXCLUDE (period)
    FROM (SELECT reviewed_at::DATE AS period, count(*) AS n_current {_FROM_DATED_REVIEWS} GROUP BY ALL)
    LEFT JOIN (
        SELECT period, count(*)::INT AS compared_columns, sum(drifted::INT)::INT AS drifted_columns,
            drift_score, drift_detected
        FROM ({_drift_tests_sql(DRIFT_INPUTS, _DAILY_COMPARISON)}) GROUP BY ALL
    ) USING (period)
    LEFT JOIN (
        SELECT DISTINCT period, mean_drift_pct, alert AS label_alert FROM ({_label_shifts_sql(_DAILY_COMPARISON)})
    ) USING (period)"""

VOCABULARY_DRIFT = f"""
    WITH per_review AS (
        SELECT review_id, sum(occurrences) AS all_words,
            sum(if(idf IS NULL, occurrences, 0)) AS new_words
        FROM ({clean_term_counts("labeled_reviews")}) LEFT JOIN model_terms USING (term)
        WHERE NOT contains(term, ' ') GROUP BY ALL
    ),
    counted AS (FROM labeled_reviews LEFT JOIN per_review USING (review_id))
    SELECT reviewed_at::DATE AS review_date, count(*) AS reviews,
        coalesce(sum(all_words), 0)::BIGINT AS words,
        coalesce(sum(new_words), 0)::BIGINT AS unknown_words,
        sum(new_words) / sum(all_words) AS unknown_share,
        (SELECT sum(new_words) / sum(all_words) FROM counted WHERE dataset = 'train')
            AS reference_unknown_share
    FROM counted WHERE dataset = 'recent' AND reviewed_at IS NOT NULL GROUP BY review_date"""

MISSING_VALUES = """
    WITH cells AS (
        SELECT dataset, unnest(['text', 'label', 'reviewed_at']) AS column_name,
            unnest(fields) AS value, list_count(fields) < 3 AS incomplete
        FROM (
            SELECT dataset, [nullif(text, ''), nullif(label, ''), reviewed_at::VARCHAR] AS fields
            FROM labeled_reviews
        )
    )
    SELECT dataset, column_name, count(*) AS reviews, reviews - count(value) AS missing,
        missing / reviews AS missing_share, count(DISTINCT value) > 1 AS informative,
        count(*) FILTER (incomplete) AS incomplete_reviews
    FROM cells GROUP BY dataset, column_name"""
