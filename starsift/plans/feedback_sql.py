"""DuckDB SQL equivalents of the plans in `starsift.plans.feedback`."""

from starsift.plans.shared_sql import CLASS_LIST

VALID_POSTS = """
    SELECT DISTINCT * REPLACE (coalesce(comment_text, '') AS comment_text)
    FROM feedback_posts
    WHERE text || predicted_label || correct_label IS NOT NULL
        AND length(coalesce(comment_text, '')) <= 500"""

FEEDBACK_LOG = f"""
    SELECT post_id, sha256(post_id::VARCHAR)[:8] AS feedback_id, * EXCLUDE (post_id)
    FROM ({VALID_POSTS})"""

FEEDBACK_CONFUSION = f"""
    SELECT predicted_label, correct_label, count(*) AS posts,
        count(DISTINCT text) AS distinct_texts,
        posts / sum(posts) OVER (PARTITION BY predicted_label) AS share
    FROM (
        SELECT text,
            if(predicted_label IN {CLASS_LIST}, predicted_label, 'OTHER') AS predicted_label,
            if(correct_label IN {CLASS_LIST}, correct_label, 'OTHER') AS correct_label
        FROM ({VALID_POSTS})
    )
    GROUP BY predicted_label, correct_label"""

CORRECTED_TRAINING_SET = f"""
    WITH winners AS (
        SELECT DISTINCT ON (text) text, post_id, correct_label FROM ({VALID_POSTS})
        WHERE correct_label IN {CLASS_LIST} ORDER BY posted_at DESC, post_id DESC
    )
    SELECT 'review' AS origin, review_id AS source_id, text,
        coalesce(correct_label, review.label) AS label,
        if(coalesce(correct_label, review.label) IS DISTINCT FROM review.label, 'corrected', 'kept')
            AS outcome
    FROM labeled_reviews AS review LEFT JOIN winners USING (text) WHERE dataset = 'train'
    UNION ALL
    SELECT 'feedback', post_id, text, correct_label, 'added'
    FROM winners ANTI JOIN labeled_reviews USING (text)"""
