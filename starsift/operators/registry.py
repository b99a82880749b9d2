"""Rank training runs, evaluate promotions, and update the model registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    count,
    desc,
    isnan,
    lit,
    min_by,
    struct,
    substring,
    when,
    xxhash64,
)

from starsift.functions.labels import CLASSES
from starsift.functions.times import utc_now
from starsift.operators.joins import LookupTable
from starsift.operators.ordering import top_per_group
from starsift.sources.scratch import checkpoint

LEADERBOARD_SIZE = 20
PROMOTION_THRESHOLD = 0.65
MODEL_ARTIFACT = "model/model.pkl"
UNKNOWN_MODEL = "Inconnu"
DEFAULT_VERSION = "1.0"
PRODUCTION, ARCHIVED = "Production", "Archived"
CLASS_METRICS = tuple(f"f1_{name.lower()}" for name in CLASSES)
RUN_METRICS = ("f1_weighted", "f1_macro", "accuracy", *CLASS_METRICS)
METADATA_SCHEMA = f"""
    experiment_id bigint, run_id string, model_name string,
    {", ".join(f"{metric} double" for metric in RUN_METRICS)},
    stage string, promoted_at timestamp_ntz, version string"""


def _metric_or_null(metric: str) -> Column:
    return when(~isnan(metric), col(metric))


def _metric_or_zero(metric: str) -> Column:
    return coalesce(_metric_or_null(metric), lit(0.0))


def _model_name(fallback: Column) -> Column:
    return coalesce("model_name", "model_type", fallback)


def rank_runs(
    runs: DataFrame, top_n: int = LEADERBOARD_SIZE, artifact: str = MODEL_ARTIFACT
) -> DataFrame:
    """Return each experiment's top runs by weighted F1. Runs with `artifact` are deployable."""
    order_by = [
        _metric_or_null("f1_weighted").desc_nulls_last(),
        desc("started_at"),
        "run_id",
    ]
    return top_per_group(runs, ["experiment_id"], order_by, top_n).select(
        "experiment_id",
        "place",
        "run_id",
        _model_name(concat(lit("run-"), substring("run_id", 1, 8))).alias(
            "display_name"
        ),
        _metric_or_zero("f1_weighted").alias("f1_weighted"),
        (col("place") == 1).alias("is_best"),
        coalesce(array_contains("artifacts", artifact), lit(False)).alias("deployable"),
    )


def get_production_models(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each experiment's latest production version and the weighted F1 of its run."""
    latest = F.max(
        when(col("stage") == PRODUCTION, struct("version_no", "version_id", "run_id"))
    )
    current_versions = (
        versions.unionByName(runs.select("experiment_id"), allowMissingColumns=True)
        .groupBy("experiment_id")
        .agg(latest["version_no"].alias("version_no"), latest["run_id"].alias("run_id"))
    )
    scores = runs.select("run_id", "model_name", "model_type", "f1_weighted")
    return (
        LookupTable(scores)
        .join(current_versions, ["run_id"], ["experiment_id"], "left")
        .select(
            "experiment_id",
            "version_no",
            "run_id",
            _model_name(lit(UNKNOWN_MODEL)).alias("model_name"),
            _metric_or_zero("f1_weighted").alias("production_f1"),
        )
    )


def evaluate_promotion_gate(
    f1: Column, production_f1: Column, threshold: float = PROMOTION_THRESHOLD
) -> Column:
    """Return a rejection reason, or 'promoted' if `f1` meets the threshold and beats production."""
    return (
        when(f1 < threshold, "below_threshold")
        .when(f1 <= production_f1, "not_better")
        .otherwise("promoted")
    )


def decide_promotions(
    leaderboard: DataFrame,
    production: DataFrame,
    threshold: float = PROMOTION_THRESHOLD,
) -> DataFrame:
    """Decide whether each experiment's best run meets the threshold and beats `production_f1`.

    The promotion gate evaluates the best run overall, but the best deployable run is deployed.
    """
    run = struct("run_id", "f1_weighted")
    candidates = leaderboard.groupBy("experiment_id").agg(
        min_by(run, "place").alias("best"),
        min_by(run, when(col("deployable"), col("place"))).alias("stored"),
    )
    best_f1 = col("best.f1_weighted")
    production_f1 = coalesce("production_f1", lit(0.0))
    gate_result = evaluate_promotion_gate(best_f1, production_f1, threshold)
    decision = (
        when(col("best").isNull(), "no_runs")
        .when((gate_result == "promoted") & col("stored").isNull(), "no_artifact")
        .otherwise(gate_result)
    )
    deployed_run = when(decision == "promoted", col("stored"))
    return candidates.join(production, "experiment_id", "full").select(
        "experiment_id",
        decision.alias("decision"),
        col("best.run_id").alias("best_run_id"),
        best_f1.alias("best_f1"),
        production_f1.alias("production_f1"),
        deployed_run["run_id"].alias("deployed_run_id"),
        deployed_run["f1_weighted"].alias("deployed_f1"),
    )


def decide_deployable_promotions(
    leaderboard: DataFrame,
    production: DataFrame,
    threshold: float = PROMOTION_THRESHOLD,
) -> DataFrame:
    """Like `decide_promotions`, but apply the promotion gate to the best deployable run."""
    run = struct("run_id", "f1_weighted")
    candidates = leaderboard.groupBy("experiment_id").agg(
        count("*").alias("runs"),
        min_by(run, when(col("deployable"), col("place"))).alias("stored"),
    )
    candidate_run = col("stored")
    production_f1 = coalesce("production_f1", lit(0.0))
    decision = (
        when(col("runs").isNull(), "no_runs")
        .when(candidate_run.isNull(), "no_artifact")
        .otherwise(
            evaluate_promotion_gate(
                candidate_run["f1_weighted"], production_f1, threshold
            )
        )
    )
    deployed_run = when(decision == "promoted", candidate_run)
    return candidates.join(production, "experiment_id", "full").select(
        "experiment_id",
        decision.alias("decision"),
        candidate_run["run_id"].alias("candidate_run_id"),
        candidate_run["f1_weighted"].alias("candidate_f1"),
        production_f1.alias("production_f1"),
        deployed_run["run_id"].alias("deployed_run_id"),
        deployed_run["f1_weighted"].alias("deployed_f1"),
    )


def to_production_metadata(production: DataFrame) -> DataFrame:
    """Convert the output of `get_production_models` to production metadata records."""
    return production.dropna(subset="version_no").select(
        "experiment_id",
        "run_id",
        "model_name",
        col("production_f1").alias("f1_weighted"),
        lit(PRODUCTION).alias("stage"),
        col("version_no").cast("string").alias("version"),
    )


def _get_promoted_runs(decisions: DataFrame) -> DataFrame:
    promoted = decisions.filter(col("decision") == "promoted")
    return promoted.select("experiment_id", col("deployed_run_id").alias("run_id"))


def upsert_production_metadata(
    existing: DataFrame, decisions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Upsert promoted runs into the production metadata, keeping one record per experiment.

    A record is unchanged if the promotion is rejected or the same run is promoted again.
    """
    records = runs.join(
        _get_promoted_runs(decisions), ["experiment_id", "run_id"], "left_semi"
    ).select(
        "experiment_id",
        "run_id",
        _model_name(lit("")).alias("model_name"),
        *(_metric_or_zero(metric).alias(metric) for metric in RUN_METRICS),
        lit(PRODUCTION).alias("stage"),
        utc_now().alias("promoted_at"),
        lit(None).cast("string").alias("version"),
    )
    updates = records.join(existing, ["experiment_id", "run_id"], "left_anti")
    return existing.join(updates, "experiment_id", "left_anti").unionByName(updates)


def merge_promotions(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Merge promotions into the registry and return every version with its `outcome`.

    Unless it is already in production, a promoted run is added as its experiment's next version
    and the previous production versions are archived.
    """
    in_production = col("stage") == PRODUCTION
    latest = F.max(when(in_production, struct("version_no", "version_id", "run_id")))
    registry_state = versions.groupBy("experiment_id").agg(
        F.max("version_no").alias("last_no"), latest["run_id"].alias("live_run_id")
    )
    promotions = checkpoint(
        _get_promoted_runs(decisions)
        .join(registry_state, "experiment_id", "left")
        .filter(~col("run_id").eqNullSafe(col("live_run_id")))
        .withColumn("version_no", coalesce("last_no", lit(0)) + 1)
    )
    new_versions = promotions.select(
        xxhash64("experiment_id", "version_no").alias("version_id"),
        "experiment_id",
        "version_no",
        "run_id",
        lit(PRODUCTION).alias("stage"),
        utc_now().alias("created_at"),
        lit("added").alias("outcome"),
    )
    change_flags = promotions.select("experiment_id", lit(True).alias("changing"))
    is_superseded = in_production & col("changing")
    flagged = LookupTable(change_flags).join(
        versions, ["experiment_id"], ["version_id"], "left"
    )
    existing_versions = flagged.withColumns(
        {
            "stage": when(is_superseded, ARCHIVED).otherwise(col("stage")),
            "outcome": when(is_superseded, "archived").otherwise("kept"),
        }
    )
    return new_versions.unionByName(existing_versions.select(*new_versions.columns))
