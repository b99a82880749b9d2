"""DuckDB SQL fragments shared by the reference queries."""

CLASS_LIST = "['NEGATIF', 'NEUTRE', 'POSITIF', 'SPAM']"
LATENCY_BOUND_LIST = "[0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5]::DOUBLE[]"
CONFIDENCE_BOUND_LIST = "[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]::DOUBLE[]"

_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def replace_all(text: str, pattern: str, replacement: str = " ") -> str:
    """Build an expression that replaces every regex match in the text."""
    return f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"


def strip_whitespace(text: str) -> str:
    """Build an expression that strips leading and trailing whitespace."""
    return replace_all(text, f"^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$", "")


def cleaned(text: str) -> str:
    """Build an expression that applies full text cleaning."""
    result = f"lower(coalesce({text}, ''))"
    for pattern in (
        "<[^>]+>",
        f"https?://[^{_WHITESPACE_CHARS}]+",
        rf"www\.[^{_WHITESPACE_CHARS}]+",
    ):
        result = replace_all(result, pattern)
    ascii_text = replace_all(f"strip_accents({result})", r"[^\x00-\x7f]", "")
    return f"trim({replace_all(ascii_text, '[^a-z]+')})"


def style_columns(text: str) -> str:
    """Build the SELECT list for the five style features."""
    text = f"coalesce({text}, '')"
    return rf"""
        length({text})::INT AS text_length,
        len(regexp_extract_all({text}, '[^{_WHITESPACE_CHARS}]+'))::INT AS word_count,
        len(regexp_extract_all({text}, '!'))::INT AS exclamation_count,
        len(regexp_extract_all({text}, '\p{{Lu}}'))
            / greatest(len(regexp_extract_all({text}, '\p{{L}}')), 1) AS uppercase_ratio,
        regexp_matches({text}, '(?i)https?://|www\.')::INT AS has_url"""


def clean_term_counts(reviews: str) -> str:
    """Build a query that counts the unigrams and bigrams in each review's cleaned text."""
    return f"""
        WITH tokenised AS (
            SELECT review_id, regexp_extract_all({cleaned("text")}, '[a-z][a-z]+') AS words
            FROM {reviews}
        ),
        placed AS (
            SELECT review_id, unnest(words) AS word, unnest(words[2:]) AS next_word FROM tokenised
        )
        SELECT review_id, term, count(*) AS occurrences
        FROM (SELECT review_id, unnest([word, word || ' ' || next_word]) AS term FROM placed)
        WHERE term IS NOT NULL
        GROUP BY ALL"""


def round_half_even(numerator: str, denominator: str) -> str:
    """Build an expression that rounds a ratio of counts to an integer, ties to even; 0/0 is 0."""
    num = f"({numerator})::HUGEINT"
    denom = f"greatest({denominator}, 1)::HUGEINT"
    return f"({num} // {denom} + (2 * ({num} % {denom}) + {num} // {denom} % 2 > {denom})::INT)"


def cumulative_bucket_counts(values: str, bounds: str) -> str:
    """Build an expression that counts the values at or below each bucket bound."""
    return f"list_transform({bounds}, lambda b: len(list_filter({values}, lambda v: v <= b)))"


def bucket_quantile(counts: str, total: str, bounds: str, percentile: str | int) -> str:
    """Build an expression that interpolates a percentile from cumulative bucket counts."""
    reaches_rank = (
        f"list_transform({counts}, lambda c: 100 * c >= {percentile} * {total})"
    )
    bucket_idx = f"list_position({reaches_rank}, true)"
    lower_bound = f"coalesce(({bounds})[{bucket_idx} - 1], 0)"
    prev_count = f"coalesce({counts}[{bucket_idx} - 1], 0)"
    fraction = f"({percentile} * {total} / 100 - {prev_count}) / ({counts}[{bucket_idx}] - {prev_count})"
    return f"coalesce({lower_bound} + (({bounds})[{bucket_idx}] - {lower_bound}) * {fraction}, ({bounds})[-1])"


def quantile_columns(
    counts: str, total: str, bounds: str, percentiles: tuple[int, ...]
) -> str:
    """Build a SELECT list with one `p<N>` column per interpolated percentile."""
    return ", ".join(
        f"{bucket_quantile(counts, total, bounds, percentile)} AS p{percentile}"
        for percentile in percentiles
    )


def label_shifts(counts: str) -> str:
    """Build a query for label percentages, drift and alerts per period.

    `counts` is a relation with columns period, label, a (reference count) and b (current count).
    """
    return f"""
        WITH totalled AS (
            SELECT *, greatest(sum(a) OVER period, 1) AS n, greatest(sum(b) OVER period, 1) AS m
            FROM {counts} WINDOW period AS (PARTITION BY period)
        ),
        shifted AS (
            SELECT *, {round_half_even("1000 * abs(a * m - b * n)", "n * m")} AS tenths FROM totalled
        )
        SELECT period, label, b,
            {round_half_even("1000 * a", "n")} / 10 AS reference_pct,
            {round_half_even("1000 * b", "m")} / 10 AS current_pct,
            tenths / 10 AS drift_abs, tenths > 100 AS label_alert,
            avg(tenths) OVER period / 10 AS mean_drift_pct, avg(tenths) OVER period > 100 AS alert
        FROM shifted WINDOW period AS (PARTITION BY period)"""
