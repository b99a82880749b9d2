"""DuckDB reference queries for `starsift.plans.scoring`.

Raw text scoring is not covered: it needs Unicode compatibility decomposition, which DuckDB lacks.
"""

from starsift.plans.shared_sql import strip_whitespace

REQUEST_OUTCOMES = f"""
    WITH requests AS (
        SELECT DISTINCT *, len(list_filter(texts, lambda t: {strip_whitespace("t")} <> '')) AS filled
        FROM score_requests WHERE kind IN ('single', 'batch')
    )
    SELECT request_id, kind,
        CASE WHEN kind = 'single' THEN
            CASE WHEN text IS NULL THEN 'missing' WHEN length(text) < 5 THEN 'too_short'
                 WHEN length(text) > 5000 THEN 'too_long'
                 WHEN {strip_whitespace("text")} = '' THEN 'blank' ELSE 'accepted' END
        ELSE
            CASE WHEN texts IS NULL OR list_count(texts) < len(texts) THEN 'missing'
                 WHEN len(texts) = 0 THEN 'too_short' WHEN len(texts) > 500 THEN 'too_long'
                 WHEN filled = 0 THEN 'blank' ELSE 'accepted' END
        END AS outcome,
        if(outcome = 'accepted', if(kind = 'single', 1, filled), 0)::INT AS review_count
    FROM requests"""

PASTED_REVIEWS = f"""
    WITH blocks AS (
        SELECT DISTINCT request_id, list_filter(
            list_transform(string_split(text, chr(10)), lambda piece: {strip_whitespace("piece")}),
            lambda piece: piece <> ''
        ) AS pieces
        FROM score_requests WHERE kind = 'paste'
    )
    SELECT request_id, generate_subscripts(pieces, 1)::INT AS line_no, unnest(pieces) AS text,
        len(pieces) > 20 AS over_limit
    FROM blocks"""
