"""DuckDB SQL equivalents of the plans in `starsift.plans.promotion`."""

_RUNS = """(
    SELECT *, CASE WHEN NOT isnan(f1_weighted) THEN f1_weighted END AS logged_f1 FROM model_runs
)"""

RUN_LEADERBOARD = f"""
    SELECT experiment_id,
        row_number() OVER (
            PARTITION BY experiment_id ORDER BY logged_f1 DESC NULLS LAST, started_at DESC, run_id
        )::INT AS place,
        run_id, coalesce(model_name, model_type, 'run-' || run_id[:8]) AS display_name,
        coalesce(logged_f1, 0) AS f1_weighted, place = 1 AS is_best,
        coalesce(list_contains(artifacts, 'model/model.pkl'), false) AS deployable
    FROM {_RUNS} QUALIFY place <= 20"""

PRODUCTION_MODELS = f"""
    WITH live AS (
        SELECT DISTINCT ON (experiment_id) experiment_id, version_no, run_id
        FROM model_versions WHERE stage = 'Production' ORDER BY version_no DESC, version_id DESC
    )
    SELECT experiment_id, version_no, run_id,
        coalesce(model_name, model_type, 'Inconnu') AS model_name,
        coalesce(logged_f1, 0) AS production_f1
    FROM (SELECT experiment_id FROM model_runs UNION SELECT experiment_id FROM model_versions)
    LEFT JOIN live USING (experiment_id)
    LEFT JOIN (SELECT * EXCLUDE (experiment_id) FROM {_RUNS}) USING (run_id)"""

PROMOTION_DECISIONS = f"""
    WITH board AS ({RUN_LEADERBOARD}),
    best AS (FROM board WHERE is_best),
    stored AS (SELECT DISTINCT ON (experiment_id) * FROM board WHERE deployable ORDER BY place)
    SELECT experiment_id,
        CASE WHEN best.run_id IS NULL THEN 'no_runs'
             WHEN best.f1_weighted < 0.65 THEN 'below_threshold'
             WHEN best.f1_weighted <= production_f1 THEN 'not_better'
             WHEN stored.run_id IS NULL THEN 'no_artifact' ELSE 'promoted' END AS decision,
        best.run_id AS best_run_id, best.f1_weighted AS best_f1, production_f1,
        CASE WHEN decision = 'promoted' THEN stored.run_id END AS deployed_run_id,
        CASE WHEN decision = 'promoted' THEN stored.f1_weighted END AS deployed_f1
    FROM ({PRODUCTION_MODELS})
    LEFT JOIN best USING (experiment_id) LEFT JOIN stored USING (experiment_id)"""

DEPLOYABLE_PROMOTION_DECISIONS = f"""
    WITH candidates AS (
        SELECT DISTINCT ON (experiment_id)
            experiment_id, run_id AS candidate_run_id, f1_weighted AS candidate_f1
        FROM ({RUN_LEADERBOARD}) WHERE deployable ORDER BY place
    )
    SELECT experiment_id,
        CASE WHEN runs IS NULL THEN 'no_runs'
             WHEN candidate_run_id IS NULL THEN 'no_artifact'
             WHEN candidate_f1 < 0.65 THEN 'below_threshold'
             WHEN candidate_f1 <= production_f1 THEN 'not_better' ELSE 'promoted' END AS decision,
        candidate_run_id, candidate_f1, production_f1,
        CASE WHEN decision = 'promoted' THEN candidate_run_id END AS deployed_run_id,
        CASE WHEN decision = 'promoted' THEN candidate_f1 END AS deployed_f1
    FROM ({PRODUCTION_MODELS}) LEFT JOIN candidates USING (experiment_id)
    LEFT JOIN (SELECT experiment_id, count(*) AS runs FROM model_runs GROUP BY ALL)
        USING (experiment_id)"""

DEPLOYED_MODELS = f"""
    SELECT old.experiment_id,
        if(decision = 'promoted', coalesce(run.model_name, run.model_type, ''), old.model_name)
            AS model_name,
        'NEGATIF,NEUTRE,POSITIF,SPAM' AS classes,
        coalesce(if(decision = 'promoted', NULL, version_no::VARCHAR), '1.0') AS version,
        coalesce(deployed_f1, if(version_no IS NULL, NULL, old.production_f1)) AS f1_score,
        coalesce(deployed_run_id, old.run_id) AS run_id
    FROM ({PRODUCTION_MODELS}) AS old JOIN ({DEPLOYABLE_PROMOTION_DECISIONS}) USING (experiment_id)
    LEFT JOIN model_runs AS run ON run.run_id = deployed_run_id"""

MERGED_REGISTRY = f"""
    WITH changes AS (
        SELECT experiment_id, deployed_run_id
        FROM ({PROMOTION_DECISIONS}) JOIN ({PRODUCTION_MODELS}) USING (experiment_id)
        WHERE decision = 'promoted' AND deployed_run_id IS DISTINCT FROM run_id
    ),
    earlier AS (
        SELECT *, stage = 'Production' AND deployed_run_id IS NOT NULL AS replaced
        FROM model_versions LEFT JOIN changes USING (experiment_id)
    )
    SELECT experiment_id, version_no, run_id, if(replaced, 'Archived', stage) AS stage,
        if(replaced, 'archived', 'kept') AS outcome
    FROM earlier
    UNION ALL
    SELECT experiment_id, coalesce(max(version_no), 0) + 1, deployed_run_id, 'Production', 'added'
    FROM changes LEFT JOIN model_versions USING (experiment_id)
    GROUP BY experiment_id, deployed_run_id"""
