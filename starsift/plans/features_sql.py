"""DuckDB SQL equivalents of the plans in `starsift.plans.features`."""

from starsift.plans.shared_sql import CLASS_LIST, clean_term_counts, round_half_even

_TRAINING_REVIEWS = (
    f"(SELECT * FROM labeled_reviews WHERE dataset = 'train' AND label IN {CLASS_LIST})"
)

CLASS_WEIGHTED_ROWS = f"""
    SELECT review_id, label, list_position({CLASS_LIST}, label) - 1 AS label_code,
        count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
            AS weight
    FROM {_TRAINING_REVIEWS}"""

STRATIFIED_FOLDS = f"""
    SELECT review_id, label,
        (ntile(3) OVER (PARTITION BY label ORDER BY review_id) - 1)::INT AS fold
    FROM {_TRAINING_REVIEWS}"""

TFIDF_VOCABULARY = f"""
    WITH chosen AS (
        SELECT term, count(*) AS doc_count, sum(occurrences)::BIGINT AS total_count,
            (SELECT count(*) FROM {_TRAINING_REVIEWS}) AS n
        FROM ({clean_term_counts(_TRAINING_REVIEWS)})
        GROUP BY term HAVING doc_count >= 2 AND doc_count <= 0.95 * n
        ORDER BY total_count DESC, term LIMIT 10000
    )
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_count,
        total_count, ln((1 + n) / (1 + doc_count)) + 1 AS idf
    FROM chosen"""

TFIDF_WEIGHTS = f"""
    WITH raw AS (
        SELECT review_id, term, (1 + ln(occurrences)) * idf AS value
        FROM ({clean_term_counts("(FROM labeled_reviews WHERE dataset IN ('train', 'test'))")})
        JOIN ({TFIDF_VOCABULARY}) USING (term)
    )
    SELECT review_id, term, value / sqrt(sum(value ** 2) OVER (PARTITION BY review_id)) AS weight
    FROM raw"""

_EXAMPLES = f"""
    SELECT *, max(size) OVER () - size AS deficit
    FROM (
        SELECT review_id, label, embedding::DOUBLE[] AS embedding,
            count(*) OVER (PARTITION BY label) AS size
        FROM review_vectors JOIN {_TRAINING_REVIEWS} USING (review_id)
        WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
    )"""


def _five_nearest_neighbours_sql(join_condition: str) -> str:
    return f"""
        WITH examples AS MATERIALIZED ({_EXAMPLES})
        SELECT seeker.review_id, seeker.label, seeker.deficit,
            other.review_id AS neighbour_id, other.label AS neighbour_label,
            list_distance(seeker.embedding, other.embedding) AS distance,
            row_number() OVER (PARTITION BY seeker.review_id ORDER BY distance, neighbour_id)::INT
                AS place
        FROM examples AS seeker
        JOIN examples AS other ON seeker.review_id <> other.review_id AND {join_condition}
        WHERE seeker.deficit > 0 QUALIFY place <= 5"""


NEAREST_SAME_CLASS = f"""
    SELECT review_id, place, neighbour_id, label, distance
    FROM ({_five_nearest_neighbours_sql("seeker.label = other.label")})"""

ADASYN_ALLOCATION = f"""
    WITH hardness AS (
        SELECT review_id, label, deficit, count(*) FILTER (label <> neighbour_label) AS others,
            sum(others) OVER (PARTITION BY label) AS class_total
        FROM ({_five_nearest_neighbours_sql("true")}) GROUP BY review_id, label, deficit
    )
    SELECT review_id, label, others::INT AS other_class_neighbours,
        {round_half_even("others * deficit", "class_total")}::BIGINT AS to_generate
    FROM hardness"""
