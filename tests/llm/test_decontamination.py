import hashlib

import numpy as np
from hypothesis import assume, given
from hypothesis import strategies as st

from starsift.llm import jobs
from starsift.llm.decontamination import measure_contamination
from starsift.llm.positional_index import PositionalIndex, find_phrase
from starsift.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_contamination_report,
    prose,
)
from tests.support import assert_same_rows, read_table_rows

ITEM_WORDS = [f"w{n}" for n in range(20)]
ITEM_SCHEMA = "item_id long, text string"


@given(
    st.text("abc", min_size=8, max_size=30),
    st.text("abc", min_size=1, max_size=4),
    st.data(),
)
def test_find_phrase_matches_brute_force(text, phrase, data):
    assume(set(phrase) <= set(text))
    slop, expected = data.draw(st.integers(0, 3)), []
    for start in (i for i, word in enumerate(text) if word == phrase[0]):
        for stop in range(start + 1, start + len(phrase) + slop + 1):
            window = iter(text[start:stop])
            if all(word in window for word in phrase):
                expected.append((start, stop))
                break
    posting_lists = [np.flatnonzero(np.array(list(text)) == word) for word in phrase]
    assert list(zip(*find_phrase(posting_lists, slop), strict=True)) == expected


def test_saved_index_supports_exact_and_proximity_queries(spark, output):
    rows = [(1, "The red fox; the RED, quick fox"), (2, "fox red"), (3, ""), (4, "fox")]
    PositionalIndex.build(
        create_local_df(spark, rows, "doc_id long, text string").coalesce(1), output
    )
    index = PositionalIndex.load(spark, output)
    queries = [
        ("q", ["red", "fox"]),
        ("absent", ["red", "hen"]),
        ("none", []),
        ("null", [None]),
    ]
    queries_df = create_local_df(spark, queries, "query_id string, words array<string>")
    for slop, spans in {0: [(1, 3)], 1: [(1, 3), (4, 7)]}.items():
        matches_df = index.search(queries_df, slop).select(
            "query_id", "doc_id", "start", "stop"
        )
        assert_same_rows(matches_df, [("q", 1, *span) for span in spans])


def test_edge_cases_match_brute_force_without_broadcast(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("starsift.llm.positional_index.PHRASES_PER_TASK", 5)
    items = [
        (10, " ".join(ITEM_WORDS)),
        (10, " ".join(ITEM_WORDS)),
        (9, " ".join(ITEM_WORDS[5:] + ["end"])),
    ]
    items += [
        (1, "tied TEXT"),
        (2, None),
        (3, "?!"),
        (None, "one"),
        (4, "a " * 14),
        (5, "école"),
    ]
    candidate_texts = [
        "-".join(ITEM_WORDS).upper() + " end",
        " ".join(ITEM_WORDS[:12]),
        " ".join(ITEM_WORDS[12:]),
        f"{prose(1, 247)} {' '.join(ITEM_WORDS[:13])}",
        f"{prose(1, 248)} {' '.join(ITEM_WORDS[:13])}",
        "a " * 5000,
        "École",
    ]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(candidate_texts, 100))
    index = PositionalIndex.build(documents(spark, rows), segment_bytes=4000)
    expected = reference_contamination_report(rows, items)
    assert [row[-1] for row in expected[-7:]] == [
        True,
        False,
        False,
        True,
        False,
        True,
        False,
    ]
    assert_same_rows(
        measure_contamination(index, create_local_df(spark, items, ITEM_SCHEMA)),
        expected,
    )


def test_handles_empty_tables_and_null_text(spark):
    for rows, items in (([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])):
        index = PositionalIndex.build(documents(spark, rows))
        report_df = measure_contamination(
            index, create_local_df(spark, items, ITEM_SCHEMA)
        )
        assert_same_rows(report_df, reference_contamination_report(rows, items))


def test_contamination_report_job_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(data_dir, "benchmark")
    ]
    expected = [
        (
            *doc_stats,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *doc_stats, item_ids, is_contaminated in reference_contamination_report(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.contamination_report(spark, data_dir), expected)
