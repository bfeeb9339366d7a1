"""Test the corpus queries and pipeline against reference SQL, on edge-case and empty tables, and under shuffle loss."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from freehold.llm import queries, statements
from freehold.llm.simhash import find_simhash_groups
from freehold.operators.execution import store
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.test_packing import assert_gapless
from tests.rows import values
from tests.test_lost_executors import losing_data

REFERENCE_SQL = {
    queries.exact_duplicates: statements.EXACT_DUPLICATES,
    queries.repeated_passages: statements.REPEATED_PASSAGES,
    queries.nearest_vectors: statements.NEAREST_VECTORS,
}
PIECES_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
EXPECTED_SCHEMAS = {
    corpus_pipeline.run: PIECES_SCHEMA,
    queries.license_findings: "doc_id:bigint,license:string,confidence:double,licenses:array<string>",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.packed_pieces: PIECES_SCHEMA,
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.toxicity_scores: "doc_id:bigint,toxic:boolean,toxic_probability:double,low_quality_probability:double",
    queries.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_empty_tables_return_empty_result_with_expected_schema(
    spark, data_dir, tmp_path
):
    for name in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(Path(data_dir, f"{name}.parquet")).empty_table(),
            tmp_path / f"{name}.parquet",
        )

    def assert_empty_with_schema(query) -> None:
        result = query(spark, str(tmp_path))
        assert result.collect() == [] and result.schema.simpleString().startswith(
            f"struct<{EXPECTED_SCHEMAS[query]}"
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(assert_empty_with_schema, EXPECTED_SCHEMAS))


def test_fingerprints_are_16_lowercase_hex_digits(spark, tmp_path):
    documents(spark, [(1, None), (2, "a")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = values(
        queries.near_duplicates(spark, str(tmp_path)), "fingerprint", by="doc_id"
    )
    assert fingerprints == ["0" * 16, "88e4fe59adf7b0cc"]


def test_each_stage_processes_full_output_of_previous_stage(spark, data_dir):
    sample = values(
        queries.read(spark, data_dir, "documents"), "doc_id", "text", "source"
    )
    docs = documents(spark, sample + make_edge_case_rows())
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(docs)
    non_toxic, exact_deduped, near_deduped, mixed = (
        values(df, "doc_id", "text") for df in stage_outputs
    )

    toxic_labels = dict(
        values(queries.read(spark, data_dir, "labels"), "doc_id", "toxic")
    )
    outcomes = Counter(
        (toxic_labels[doc_id], (doc_id, text) in non_toxic)
        for doc_id, text, _ in sample
        if doc_id in toxic_labels
    )
    assert outcomes[1, False] > 3 * outcomes[1, True] and outcomes[0, False] == 0
    assert sorted(text or "" for _, text in exact_deduped) == sorted(
        {text or "" for _, text in non_toxic}
    )
    assert set(near_deduped) < set(exact_deduped)
    assert {doc_id for doc_id, _ in near_deduped} == set(
        values(find_simhash_groups(stage_outputs[1]), "component_id")
    )
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 3

    packed_df = corpus_pipeline.pack(spark, docs, data_dir)
    assert Counter(values(packed_df.filter("piece = 0"), "doc_id")) == Counter(
        doc_id for doc_id, _ in mixed
    )
    assert_gapless(packed_df, queries.SEQUENCE_TOKENS)


def test_pipeline_result_is_unchanged_when_shuffle_output_is_lost(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    expected = corpus_pipeline.run(spark, input_dir).collect()
    with losing_data(spark) as lost:
        assert_same_rows(corpus_pipeline.run(spark, input_dir), expected)
    assert lost and expected
