"""Linear text models stored as a table of terms, each with its IDF and per-class coefficients."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, log, sqrt

from starsift.functions.labels import CLASSES
from starsift.functions.numbers import safe_divide
from starsift.functions.terms import tokenize
from starsift.matrices import to_matrix
from starsift.models.features import table_digest
from starsift.operators.joins import salted_join
from starsift.operators.vocabulary import count_terms

BIAS_TERM = "<bias>"
COEFFICIENTS = tuple(f"w_{name.lower()}" for name in CLASSES)


@dataclass(frozen=True)
class JoinedTerms:
    """Computes class scores, without intercepts, by joining a term table too large to broadcast."""

    terms: DataFrame

    to_matrix = staticmethod(to_matrix)

    def contributions(
        self, df: DataFrame, text: Column, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return the class score contributions (`by_class`) per row and in-vocabulary `term`."""
        matched_terms = salted_join(
            count_terms(df, tokenize(text), key_cols), self.terms, ["term"], key_cols
        )
        tfidf = (1 + log("occurrences")) * col("idf")
        norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*key_cols)))
        by_class = array(*(col("weight") * col(name) for name in COEFFICIENTS))
        weighted_terms = matched_terms.withColumn("weight", safe_divide(tfidf, norm))
        return weighted_terms.select(*key_cols, "term", by_class.alias("by_class"))

    def attach(
        self, df: DataFrame, source: Column, key_cols: Sequence[str]
    ) -> DataFrame:
        totals = array(*(F.sum(col("by_class")[code]) for code in range(len(CLASSES))))
        scores = (
            self.contributions(df, source, key_cols)
            .groupBy(*key_cols)
            .agg(totals.alias("features"))
        )
        features_or_zeros = coalesce("features", lit([0.0] * len(CLASSES)))
        return df.join(scores, list(key_cols), "left").withColumn(
            "features", features_or_zeros
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.terms.write.parquet(f"{path}/terms")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "JoinedTerms":
        return cls(spark.read.parquet(f"{path}/terms"))

    def digest(self) -> bytes:
        return table_digest(self.terms)
