import random
import zlib
from collections import Counter

import numpy as np
import pytest

from starsift.llm import jobs
from starsift.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from starsift.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows


def assert_balanced_contiguous_shards(rows: list, num_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


@pytest.mark.parametrize("axes, bits", [(1, 5), (2, 1), (2, 5), (3, 4), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.indices([2**bits] * axes).reshape(axes, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, index.argsort()])).sum(axis=0) == 1).all()


def test_filter_on_either_skewed_dimension_prunes_most_shards(spark, output):
    rng = random.Random(1)
    rows = [
        (n, rng.paretovariate(1), f"host{rng.randrange(900):03d}") for n in range(4000)
    ]
    input_df = create_local_df(spark, rows, "doc_id long, size double, host string")
    manifest_df = write_shards(
        assign_hilbert_shards(input_df, ["size", "host"], 16), ["size", "host"], output
    )
    assert sum(file.n_rows for file in manifest_df.collect()) == len(rows)
    for predicate in (
        "1.1 BETWEEN min.size AND max.size",
        "'host777' BETWEEN min.host AND max.host",
    ):
        assert 0 < manifest_df.filter(predicate).select("shard").distinct().count() <= 7


def test_shards_stay_balanced_with_nulls_duplicates_and_skew(spark):
    rows = [(n, "hot", 1.0, None) for n in range(70)] + [(5, "hot", 1.0, None)] * 3
    rows += [
        (None, None, None, None),
        (80, "", float("nan"), None),
        (81, "é" * 50_000, -1.0, None),
    ]
    input_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, a string, b double, c int")
    )
    sharded_df = assign_hilbert_shards(input_df, ["a", "b", "c"], 8)
    assert_balanced_contiguous_shards(sharded_df.collect(), 8)
    expected_df = input_df.drop("shard")
    assert Counter(
        map(repr, sharded_df.select(expected_df.columns).collect())
    ) == Counter(map(repr, expected_df.collect()))
    assert assign_hilbert_shards(input_df.limit(0), ["a"], 8).isEmpty()


def test_weights_are_balanced_to_within_one_row(spark):
    rows = [(n, n % 50 or None) for n in range(1000)]
    input_df = create_local_df(spark, rows, "doc_id long, size long")
    totals_df = (
        assign_hilbert_shards(input_df, ["size"], 4, weight="size")
        .groupBy("shard")
        .sum("size")
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx(
        [24_500 / 4] * 4, abs=50
    )


def test_shard_documents_job_assigns_every_document(spark, data_dir):
    sharded_rows = jobs.shard_documents(spark, data_dir).collect()
    assert_balanced_contiguous_shards(sharded_rows, 8)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
    }
    expected = (
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    )
    assert_same_rows((row[:4] for row in sharded_rows), expected)
