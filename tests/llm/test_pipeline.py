from pyspark.sql import functions as F

import corpus_pipeline
from starsift.llm import jobs
from starsift.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_contamination_report,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_packing, sequence_sizes
from tests.llm.test_simhash import reference_duplicate_groups
from tests.support import assert_same_rows, read_table_rows


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    accepted_ids = {
        row.doc_id
        for row in jobs.classify_quality(spark, data_dir).collect()
        if row.predicted
    }
    source_rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(data_dir, "benchmark")
    ]
    accepted_rows = [row for row in source_rows if row[0] in accepted_ids]
    canonical_ids = {
        group_id for *_, group_id in reference_duplicate_groups(accepted_rows)
    }
    deduplicated_rows = [row for row in accepted_rows if row[0] in canonical_ids]
    contaminated_ids = {
        row[0]
        for row in reference_contamination_report(deduplicated_rows, items)
        if row[-1]
    }
    clean_rows = [row for row in deduplicated_rows if row[0] not in contaminated_ids]
    assert (
        len(source_rows)
        > len(accepted_rows)
        > len(deduplicated_rows)
        > len(clean_rows)
        > 0.7 * len(source_rows)
    )
    packed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert_same_rows(
        ((*row[:4], row.ids) for row in packed_rows),
        reference_packing(clean_rows, 1024),
    )
    assert max(sequence_sizes(packed_rows)) == 1024


def test_filter_quality_preserves_schema_and_drops_empty_texts(spark, data_dir):
    source_df = jobs.read_corpus_table(spark, data_dir, "documents")
    edge_case_df = create_local_df(
        spark, EDGE_CASE_DOCUMENTS, "doc_id long, text string"
    )
    edge_case_df = edge_case_df.withColumn("doc_id", -F.abs("doc_id"))
    input_df = with_conflicting_columns(
        source_df.unionByName(edge_case_df, allowMissingColumns=True)
    )
    filtered_df = corpus_pipeline.filter_quality(spark, input_df, data_dir)
    assert filtered_df.schema == input_df.schema
    texts = [row.text for row in filtered_df.filter("score = 'extra'").collect()]
    assert len(texts) > 800 and all(text and text.strip() for text in texts)


def test_deduplication_keeps_one_row_per_group(spark, data_dir):
    input_df = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, input_df, data_dir)
    expected = {row for row in input_df.collect() if row.doc_id not in (2, 3, 6)}
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(deduplicated_df, expected)


def test_decontaminate_drops_only_documents_meeting_overlap_threshold(spark, data_dir):
    benchmark_text = read_table_rows(data_dir, "benchmark")[0]["text"]
    overlapping_rows = [
        (50, f"{prose(1, 100)} {benchmark_text}"),
        (51, f"{prose(2, 5000)} {benchmark_text}"),
    ]
    input_df = documents(spark, EDGE_CASE_DOCUMENTS + overlapping_rows)
    clean_df = corpus_pipeline.decontaminate(spark, input_df, data_dir)
    assert clean_df.columns == input_df.columns
    assert_same_rows(clean_df, (row for row in input_df.collect() if row.doc_id != 50))


def test_pack_sequences_handles_edge_cases(spark, data_dir):
    packed_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_DOCUMENTS), data_dir
    )
    pieces_df = packed_df.select("doc_id", "piece", "start", "length", "ids")
    assert_same_rows(pieces_df, reference_packing(EDGE_CASE_DOCUMENTS, 1024))


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), data_dir).collect() == []
