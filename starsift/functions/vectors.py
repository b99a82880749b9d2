"""Vector arithmetic on columns of equal-length numeric arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import transform


def vector_sum(vectors: Column | str) -> Column:
    """Aggregate vectors into their element-wise sum."""
    # Import lazily: Python workers also load this module, and MLlib takes a second to import.
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    return vector_to_array(Summarizer.sum(array_to_vector(vectors)))


def divide_vector(vector: Column | str, divisor: Column) -> Column:
    """Divide a vector by a scalar, returning single-precision floats."""
    return transform(vector, lambda value: (value / divisor).cast("float"))
