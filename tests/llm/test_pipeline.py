"""Tests for the corpus pipeline and for behaviour shared by all jobs and operators."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stintworks.llm import queries
from stintworks.llm.language import identify_languages, train_language_model
from stintworks.llm.mixing import mix_sources, tempered_weights
from stintworks.llm.pii import find_personal_data
from stintworks.llm.quality import assess_documents
from stintworks.llm.sharding import assign_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, get_executed_plan, generate_prose

ROW_PRESERVING_JOBS = [
    queries.document_shards,
    queries.document_languages,
    queries.near_duplicate_documents,
    queries.quality_verdicts,
    queries.near_duplicate_embeddings,
    queries.page_texts,
    queries.repeated_passages,
    queries.personal_data,
    queries.packed_documents,
]
JOBS = [*ROW_PRESERVING_JOBS, queries.source_mixture, corpus_pipeline.run]
CONFLICTING_COLUMNS = "carried result row draw copy size rate group shard spans kept score _value a.b".split()
COLUMNS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()},
}


def write_corpus(data_dir, extra_columns=(), **tables) -> str:
    for name, columns in COLUMNS.items():
        extra_values = dict.fromkeys(extra_columns, "own")
        rows = [dict(zip(columns, row)) | extra_values for row in tables.get(name, [])]
        schema = pa.schema(columns | dict.fromkeys(extra_columns, pa.string()))
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    """Write nine rows per table, with nulls in every base column, a duplicate row and conflicting column names."""
    text_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(7, generate_prose(1, 200), "en")] * 2,
    ]
    vector_rows = [
        (row[0], [1.0, 2.0] if row[1] else None, len(row)) for row in text_rows
    ]
    data_dir = tmp_path_factory.mktemp("odd")
    return write_corpus(
        data_dir,
        CONFLICTING_COLUMNS,
        documents=text_rows,
        pages=text_rows,
        embeddings=vector_rows,
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", ROW_PRESERVING_JOBS)
def test_preserves_row_count_for_edge_case_input(spark, odd_corpus, job):
    assert len(job(spark, odd_corpus).collect()) == 9


def test_null_text_has_same_size_and_checksum_as_empty_text(spark, odd_corpus):
    actual = {
        row.doc_id: row[1:4]
        for row in queries.document_shards(spark, odd_corpus).collect()
    }
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        data = (text or "").encode()
        assert actual[doc_id] == (len(data) + 1, zlib.crc32(data), "key")


@pytest.mark.parametrize(
    "operator, replaced",
    [
        (lambda df: assign_shards(df, 3), "shard"),
        (lambda df: mix_sources(df, tempered_weights(1), epochs=9), "copy"),
        (lambda df: identify_languages(df, train_language_model(df)), "score"),
        (assess_documents, "kept"),
        (find_personal_data, "spans"),
    ],
)
def test_extra_columns_pass_through_unless_overwritten_by_output(
    spark, odd_corpus, operator, replaced
):
    result_df = operator(queries.read_table(spark, odd_corpus, "documents"))
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert [name for name in CONFLICTING_COLUMNS if row[name] != "own"] == [replaced]


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, odd_corpus):
    docs_df = queries.read_table(spark, odd_corpus, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        result_df = stage(spark, docs_df, odd_corpus)
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            row[name] == "own"
            for row in result_df.collect()
            for name in CONFLICTING_COLUMNS
        )
    assert pack(spark, docs_df, odd_corpus).count() == 9


@pytest.mark.parametrize(
    "job", [queries.document_shards, queries.source_mixture, queries.quality_verdicts]
)
def test_native_jobs_use_no_python_udfs(spark, odd_corpus, job):
    plan = get_executed_plan(job(spark, odd_corpus))
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "SinglePartition")
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The email address and low-quality texts are synthetic test data.
    clean_texts = [generate_prose(seed, 150) for seed in range(200)]
    texts = [
        *clean_texts,
        clean_texts[0].upper(),
        f"Home | News | Sport\n{clean_texts[1]}",
        "spam " * 50,
        None,
    ]
    texts.append(f"Write to jane [at] example [dot] org. {generate_prose(-500, 150)}")
    rows = [
        (n, text, "en", "web" if n % 10 else "books", 0) for n, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    cleaned, deduplicated, redacted, mixed = (
        spark.read.parquet(str(tmp_path / "out" / name)).collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert {row.doc_id for row in cleaned} == {*range(202), 204}
    assert {row.doc_id for row in deduplicated} == {*range(200), 204}
    expected_texts = dict(enumerate(clean_texts)) | {
        204: f"Write to [EMAIL]. {generate_prose(-500, 150)}"
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(
        (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
        for row in mixed
    )
    assert sum(row.source == "books" for row in mixed) / len(mixed) == pytest.approx(
        0.25, abs=0.08
    )
    assert Counter(row.doc_id for row in packed_df.collect()) == Counter(
        row.doc_id for row in mixed
    )
