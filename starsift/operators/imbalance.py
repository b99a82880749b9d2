"""Class imbalance handling: class weights and oversampling with SMOTE or ADASYN.

See Chawla et al. (2002) for SMOTE and He et al. (2008) for ADASYN.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    zip_with,
)

from starsift.concurrency import computed_once, run_concurrently
from starsift.functions.draws import SEED, random_int, random_uniform, shuffle_key
from starsift.functions.labels import encode_label, is_class
from starsift.functions.numbers import is_finite_array, round_ratio
from starsift.operators.joins import LookupTable
from starsift.operators.neighbours import nearest_neighbours
from starsift.operators.ordering import running_totals
from starsift.operators.sampling import lookup_by_stratum
from starsift.sources.scratch import checkpoint
from starsift.sources.tables import create_local_df

EMBEDDING_SIZE = 384
NEIGHBOURS = 5
APPROXIMATE_RECALL = 0.96

_SAMPLES_PER_BATCH = 10_000
_SYNTHETIC_SCHEMA = """
    label string, synthetic_no bigint, base_id bigint, neighbour_id bigint, gap double,
    embedding array<float>"""


def class_sizes(df: DataFrame) -> dict[str, int]:
    """Return the row count of each class present in the data."""
    return dict(sorted(df.filter(is_class("label")).groupBy("label").count().collect()))


def add_class_weights(df: DataFrame) -> DataFrame:
    """Add `label_code` and a `weight` column that gives every class the same total weight."""
    sizes = class_sizes(df)
    weights = {
        label: sum(sizes.values()) / (len(sizes) * size)
        for label, size in sizes.items()
    }
    return df.withColumns(
        {
            "label_code": encode_label("label"),
            "weight": lookup_by_stratum("label", weights).cast("double"),
        }
    )


def join_embeddings(reviews: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Join reviews to their embeddings, dropping those without a complete, finite `embedding`."""
    return embeddings.filter(is_finite_array("embedding", EMBEDDING_SIZE)).join(
        reviews, "review_id"
    )


@dataclass(frozen=True)
class OversamplingResult:
    """Real and synthetic rows, with the strategy that was applied after any fallback."""

    requested: str
    strategy: str
    real: DataFrame
    synthetic: DataFrame
    rows_before: dict[str, int]
    rows_after: dict[str, int]

    def training_set(self) -> DataFrame:
        """Return the union of real and synthetic rows, with an `is_synthetic` flag."""
        return self.real.withColumn("is_synthetic", lit(False)).unionByName(
            self.synthetic.withColumn("is_synthetic", lit(True)),
            allowMissingColumns=True,
        )

    def report(self) -> dict:
        """Summarise the requested and applied strategies and the class sizes before and after."""
        return {
            "requested": self.requested,
            "strategy": self.strategy,
            "fell_back": self.strategy != self.requested,
            "rows_before": self.rows_before,
            "rows_after": self.rows_after,
        }


class Oversampler:
    """Oversamples the minority classes of a training set to the size of the majority class.

    The input requires `review_id`, a valid class in `label` and an `embedding`, and is scanned
    several times. The neighbour search is exact unless a target `recall` is given.
    """

    def __init__(
        self, examples: DataFrame, recall: float | None = None, seed: int = SEED
    ):
        self._examples = examples.select("review_id", "label", "embedding")
        self._spark = examples.sparkSession
        self._recall = recall
        self._seed = seed
        self._sizes = class_sizes(examples)
        majority_size = max(self._sizes.values(), default=0)
        self._deficits = {
            label: majority_size - n
            for label, n in self._sizes.items()
            if n < majority_size
        }
        self._in_minority = col("label").isin(*self._deficits)
        self._minority = self._examples.filter(self._in_minority)

    @computed_once
    def neighbours(self) -> DataFrame:
        """The nearest same-class neighbours of each minority example."""
        points = self._minority.withColumnRenamed("label", "scope")
        neighbours_df = nearest_neighbours(
            points.withColumn("wanted", lit(True)), NEIGHBOURS, self._recall
        ).withColumnRenamed("scope", "label")
        return checkpoint(
            neighbours_df.select(
                "review_id", "place", "neighbour_id", "label", "distance"
            )
        )

    @computed_once
    def allocation(self) -> DataFrame:
        """The ADASYN sample count per minority example, weighted by its other-class neighbours."""
        points = self._examples.select(
            "review_id",
            "embedding",
            lit("all").alias("scope"),
            self._in_minority.alias("wanted"),
        )
        labels = self._examples.select(
            col("review_id").alias("neighbour_id"),
            col("label").alias("neighbour_label"),
        )
        neighbours_df = checkpoint(nearest_neighbours(points, NEIGHBOURS, self._recall))
        other_class_counts = checkpoint(
            LookupTable(labels)
            .join(neighbours_df, ["neighbour_id"], ["review_id"])
            .join(self._minority.select("review_id", "label"), "review_id")
            .groupBy("review_id", "label")
            .agg(count_if(col("label") != col("neighbour_label")).alias("others"))
        )
        totals = dict(other_class_counts.groupBy("label").sum("others").collect())
        num_samples = round_ratio(
            col("others") * lookup_by_stratum("label", self._deficits),
            lookup_by_stratum("label", totals),
        )
        return other_class_counts.select(
            "review_id",
            "label",
            col("others").cast("int").alias("other_class_neighbours"),
            num_samples.alias("to_generate"),
        )

    def apply(self, strategy: str) -> OversamplingResult:
        """Oversample using the 'adasyn', 'smote' or 'none' strategy.

        ADASYN falls back to SMOTE if any minority class would get no synthetic rows. Both fall back
        to 'none' if a minority class is too small for each example to have five neighbours.
        """
        if strategy not in ("adasyn", "smote", "none"):
            raise ValueError(f"Unknown oversampling strategy: {strategy}")
        too_small = any(self._sizes[label] <= NEIGHBOURS for label in self._deficits)
        if strategy == "none" or too_small or not self._deficits:
            applied, added_counts, synthetic = (
                "none",
                {},
                create_local_df(self._spark, [], _SYNTHETIC_SCHEMA),
            )
        else:
            steps = [lambda: self._choose_bases(strategy), lambda: self._lookups]
            (applied, added_counts, bases), _ = run_concurrently(self._spark, steps)
            synthetic = self._interpolate(bases)
        sizes_after = {
            label: size + added_counts.get(label, 0)
            for label, size in self._sizes.items()
        }
        return OversamplingResult(
            strategy, applied, self._examples, synthetic, self._sizes, sizes_after
        )

    def _choose_bases(self, strategy: str) -> tuple[str, dict[str, int], DataFrame]:
        """Return the applied strategy, synthetic row counts per class and each row's base example."""
        if strategy == "adasyn":
            added_counts = dict(
                self.allocation.groupBy("label").sum("to_generate").collect()
            )
            if all(added_counts.values()):
                return (
                    "adasyn",
                    added_counts,
                    self._allocated_bases(sum(added_counts.values())),
                )
        return "smote", self._deficits, self._uniform_bases()

    def _number_within_class(self, df: DataFrame, step_col: str) -> DataFrame:
        """Order each class randomly and add `reached`, the running total of `step_col`."""
        keyed_df = df.withColumn("turn", shuffle_key("review_id", seed=self._seed))
        bucket = shiftright("turn", 48)
        numbered_df = running_totals(
            keyed_df, ["label"], "turn", bucket, {"reached": step_col}
        )
        return numbered_df.withColumnRenamed("review_id", "base_id")

    def _tasks_for(self, num_samples: int) -> int:
        cores = self._spark.sparkContext.defaultParallelism
        return max(
            1, min(num_samples // 1000, cores), num_samples // (10 * _SAMPLES_PER_BATCH)
        )

    def _uniform_bases(self) -> DataFrame:
        indexed_bases = self._number_within_class(
            self._minority.select("review_id", "label", lit(1).alias("step")), "step"
        ).select("label", "reached", "base_id")
        max_deficit = max(self._deficits.values())
        base_index = random_int(
            lookup_by_stratum("label", self._sizes),
            "label",
            "synthetic_no",
            seed=self._seed,
        )
        samples = (
            self._spark.range(
                1, max_deficit + 1, numPartitions=self._tasks_for(max_deficit)
            )
            .toDF("synthetic_no")
            .withColumn("label", explode(lit(list(self._deficits))))
            .filter(col("synthetic_no") <= lookup_by_stratum("label", self._deficits))
            .withColumn("reached", base_index + 1)
        )
        return (
            LookupTable(indexed_bases)
            .join(samples, ["label", "reached"], ["synthetic_no"])
            .drop("reached")
        )

    def _allocated_bases(self, num_samples: int) -> DataFrame:
        """Return one row per allocated sample, batching large allocations across tasks."""
        allocations = self._number_within_class(
            self.allocation.filter("to_generate > 0"), "to_generate"
        )
        first_sample_no = col("reached") - col("to_generate") + 1
        batch_end = least("reached", col("start") + _SAMPLES_PER_BATCH - 1)
        return (
            allocations.withColumn(
                "start",
                explode(sequence(first_sample_no, "reached", lit(_SAMPLES_PER_BATCH))),
            )
            .repartition(self._tasks_for(num_samples), "label", "start")
            .select(
                "label",
                "base_id",
                explode(sequence("start", batch_end)).alias("synthetic_no"),
            )
        )

    @computed_once
    def _lookups(self) -> list[LookupTable]:
        """Lookup tables of the minority examples' ranked neighbours and embeddings."""

        def build_neighbour_lookup() -> LookupTable:
            renamed_df = self.neighbours.withColumnRenamed("review_id", "base_id")
            return LookupTable(renamed_df.select("base_id", "place", "neighbour_id"))

        return run_concurrently(
            self._spark,
            [build_neighbour_lookup, lambda: LookupTable(self._minority.drop("label"))],
        )

    def _interpolate(self, bases: DataFrame) -> DataFrame:
        """Generate synthetic rows by random interpolation between each base and a random neighbour."""
        row_key = ["label", "synthetic_no"]
        rank = (
            random_int(NEIGHBOURS, lit("neighbour"), *row_key, seed=self._seed).cast(
                "int"
            )
            + 1
        )
        neighbour_lookup, embedding_lookup = self._lookups
        df = neighbour_lookup.join(
            bases.withColumn("place", rank), ["base_id", "place"], row_key
        )
        for endpoint in ("base", "neighbour"):
            keyed_df = df.withColumnRenamed(f"{endpoint}_id", "review_id")
            joined_df = embedding_lookup.join(keyed_df, ["review_id"], row_key)
            df = joined_df.withColumnsRenamed(
                {"review_id": f"{endpoint}_id", "embedding": endpoint}
            )
        embedding = zip_with(
            "base",
            "neighbour",
            lambda start, end: (start + col("gap") * (end.cast("double") - start)).cast(
                "float"
            ),
        )
        return df.withColumn(
            "gap", random_uniform(lit("gap"), *row_key, seed=self._seed)
        ).select(
            *row_key, "base_id", "neighbour_id", "gap", embedding.alias("embedding")
        )
