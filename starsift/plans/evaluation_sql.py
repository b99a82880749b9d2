"""DuckDB SQL equivalents of the plans in `starsift.plans.evaluation`."""

from starsift.plans.shared_sql import CLASS_LIST

PREDICTIONS_FROM_OUTPUTS = f"""
    WITH usable AS (
        SELECT DISTINCT * FROM model_outputs
        WHERE len(logits) = 4 AND len(list_filter(logits, lambda x: isfinite(x))) = 4
    ),
    scored AS (
        SELECT *, list_transform(logits, lambda x: exp(x - list_max(logits))) AS odds,
            list_select({CLASS_LIST}, list_grade_up(list_transform(logits, lambda x, i: (-x, i))))
                AS ranked
        FROM usable
    )
    SELECT review_id, model_name, ranked[1] AS predicted, 1 / list_sum(odds) AS confidence,
        odds[1] * confidence AS p_negatif, odds[2] * confidence AS p_neutre,
        odds[3] * confidence AS p_positif, odds[4] * confidence AS p_spam,
        array_to_string(ranked, ',') AS ranking
    FROM scored"""

_LABELLED_PREDICTIONS = f"""
    SELECT model_name, label AS truth, predicted
    FROM ({PREDICTIONS_FROM_OUTPUTS}) JOIN labeled_reviews USING (review_id)
    WHERE label IN {CLASS_LIST}"""

CONFUSION_MATRIX = f"""
    SELECT model_name, true_label, predicted_label,
        count(*) FILTER (truth = true_label AND predicted = predicted_label) AS reviews
    FROM (
        SELECT *, unnest({CLASS_LIST}) AS predicted_label
        FROM (SELECT *, unnest({CLASS_LIST}) AS true_label FROM ({_LABELLED_PREDICTIONS}))
    )
    GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
    WITH counts AS (
        SELECT model_name, label, count(*) FILTER (truth = label) AS support,
            count(*) FILTER (predicted = label) AS predicted_count,
            count(*) FILTER (truth = label AND predicted = label) AS hits
        FROM (SELECT *, unnest({CLASS_LIST}) AS label FROM ({_LABELLED_PREDICTIONS})) GROUP BY ALL
    )
    SELECT model_name, label, hits / greatest(predicted_count, 1) AS precision_score,
        hits / greatest(support, 1) AS recall_score,
        2 * hits / greatest(support + predicted_count, 1) AS f1, support, predicted_count
    FROM counts"""

MODEL_METRICS = f"""
    SELECT model_name, sum(support)::BIGINT AS reviews,
        sum(recall_score * support) / reviews AS accuracy,
        sum(f1 * support) / reviews AS f1_weighted,
        avg(f1) FILTER (support + predicted_count > 0) AS f1_macro,
        row_number() OVER (ORDER BY f1_weighted DESC, model_name)::INT AS place
    FROM ({CLASSIFICATION_REPORT}) GROUP BY model_name"""
