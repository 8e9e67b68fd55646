import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from stintworks.llm import queries
from stintworks.llm.quality import (
    assess_documents,
    clean_documents,
    first_line_violation,
)
from stintworks.llm.sql import WORD_AND_LINE_STATISTICS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_stored_rows,
)

# The low-quality lines below are synthetic test data.
LINES = {
    "A short sentence.": None,
    'He said "stop!"  \r': None,
    "A longer line of prose may well end without any mark": None,
    "Either a | b holds here, or it does not.": None,
    "": None,
    " \t": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "Read more...": "navigation",
    "© 2020 Nobody. All Rights Reserved.": "boilerplate",
    f"The privacy policy is discussed at length. {generate_prose(1, 40)}": None,
    "Latest posts": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "so### many$$$ odd%%% signs&&& in*** here.": "punctuation",
    " ".join(f"w{n}" for n in range(120)): "punctuation",
}


def assert_matches_reference_sql(result_df, rows):
    table = pa.Table.from_pylist(rows)
    with duckdb.connect() as connection:
        expected = connection.register("documents", table).sql(WORD_AND_LINE_STATISTICS)
        assert sorted(
            map(tuple, result_df.select(*expected.columns).collect())
        ) == sorted(expected.fetchall())


def test_reports_first_violated_rule_per_line(spark):
    violations_df = make_documents(spark, [*LINES]).select(
        "text", first_line_violation(col("text"))
    )
    assert dict(violations_df.collect()) == LINES


def test_statistics_match_hand_computed_values(spark):
    text = "a b c d e f\n\n\né #<x> a b c d e\na b c d e f"
    row = assess_documents(make_documents(spark, [text])).first()
    assert row[2:8] == (19, 22, 3, 1, 17, True)


def test_statistics_for_edge_case_and_long_texts_match_reference_sql(spark):
    long_text = generate_prose(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *LINES,
        "a " * 5,
        "a " * 6,
        "a b " * 30_000,
        f"{long_text}\n{long_text[:500]}",
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    assert_matches_reference_sql(assess_documents(make_documents(spark, texts)), rows)


def test_removes_failing_lines_and_drops_heavily_filtered_documents(spark):
    clean_text = generate_prose(3, 60)
    menu = " | ".join(f"item{n}" for n in range(20))
    texts = [
        f"{menu}\n{clean_text}\n\nAll rights reserved.",
        f"{menu}\n{generate_prose(4, 12)}",
        "Short.",
        None,
    ]
    df = make_documents(
        spark, [*texts, clean_text, clean_text], [0, 1, 2, 3, 4, 4]
    ).withColumn("kept", lit("x"))
    assert sorted(clean_documents(df).collect()) == [
        (0, f"{clean_text}\n", "x"),
        (4, clean_text, "x"),
        (4, clean_text, "x"),
    ]


def test_job_matches_reference_sql_and_quality_labels(spark, sample_data):
    result_df = queries.quality_verdicts(spark, sample_data)
    assert_matches_reference_sql(result_df, read_stored_rows(sample_data, "documents"))
    labelled_df = result_df.where("NOT base_failed").join(
        queries.read_table(spark, sample_data, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates == {0: pytest.approx(0, abs=0.1), 1: 1}
