"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from starsift.llm.batches import select_id_and_text, map_text_batches
from starsift.llm.components import condensed, connected_components
from starsift.llm.frames import split_documents, exclude_documents
from starsift.llm.hamming import find_hamming_edges
from starsift.operators.joins import LookupTable
from starsift.sources.scratch import stage_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_HASHES_PER_BATCH = 2**16 - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority vote over the shingle hashes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the `doc_id` and SimHash `fingerprint` of each row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than
    `shingle_words` words forms a single shingle. Null, empty or blank text has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        fingerprints = pa.array(
            [simhash(text, shingle_words) for text in texts], pa.int64()
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})

    return map_text_batches(
        select_id_and_text(documents),
        fingerprint_batch,
        "doc_id long, fingerprint long",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Documents share an edge when the Hamming distance between their fingerprints is at most
    `max_distance`, and `component_id` is the smallest id in the connected component. Text is read
    once and never shuffled. Fingerprints are deduplicated for the search and edges are condensed
    locally, so a large group of duplicates is never expanded into all its pairs.

    Text with no words gets no special handling. Duplicate input rows each produce an output row.
    Null ids are ignored when choosing `component_id`, which is null only if every id in the group
    is null.
    """
    fingerprints = stage_to_parquet(simhash_fingerprints(documents, shingle_words))
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance, condense=condensed)
    )
    matched_fingerprints = stage_to_parquet(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("least"), count("*").alias("copies"))
        .join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR label IS NOT NULL")
        .select("fingerprint", "least", coalesce("label", "fingerprint").alias("label"))
    )
    min_id_by_label = LookupTable(
        matched_fingerprints.groupBy("label").agg(F.min("least").alias("name"))
    )
    component_lookup = LookupTable(
        min_id_by_label.join(matched_fingerprints, ["label"], ["fingerprint"]).select(
            "fingerprint", "name"
        )
    )
    return component_lookup.join(
        fingerprints, ["fingerprint"], ["doc_id"], "left"
    ).select("doc_id", "fingerprint", coalesce("name", "doc_id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Exact duplicate rows are reduced to one. If a row is dropped as a near-duplicate, all rows
    with the same `doc_id` are dropped too.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    canonical_df = exclude_documents(documents, groups.filter(~is_canonical))
    duplicate_ids = (
        groups.filter(is_canonical).groupBy("doc_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return canonical_df
    # Compare text only for rows with duplicate ids, to avoid shuffling the whole corpus.
    duplicate_df, unique_df = split_documents(canonical_df, duplicate_ids)
    return unique_df.union(duplicate_df.dropDuplicates(["doc_id", "text"]))
