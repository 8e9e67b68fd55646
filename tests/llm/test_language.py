import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, expr

from stintworks.errors import RequestError
from stintworks.llm import queries
from stintworks.llm.language import NGrams, identify_languages, train_language_model
from tests.llm.corpus import make_documents, make_df

EXAMPLES = [
    ("en", "the cat"),
    ("en", "then"),
    ("de", "der Bär"),
    (None, "x"),
    ("fr", None),
]


def make_labelled_df(spark, rows):
    return make_df(spark, rows, lang=pa.string(), text=pa.string())


def count_ngrams(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_df(spark, EXAMPLES))


def collect_predictions(spark, model, texts):
    return [
        row[2:]
        for row in sorted(
            identify_languages(make_documents(spark, texts), model).collect()
        )
    ]


def test_posterior_matches_reference_naive_bayes(spark, model):
    def log_joint(prior, counts):
        total = counts.total() + 0.1 * 2**17
        terms = (
            n * math.log((counts[ngram] + 0.1) / total)
            for ngram, n in count_ngrams("Te r").items()
        )
        return math.log(prior) + sum(terms)

    english_log_joint = log_joint(2 / 3, count_ngrams("the cat") + count_ngrams("then"))
    odds = math.exp(english_log_joint - log_joint(1 / 3, count_ngrams("der Bär")))
    expected = (
        "en" if odds > 1 else "de",
        pytest.approx(max(odds, 1) / (1 + odds), abs=1e-5),
    )
    assert collect_predictions(spark, model, ["Te r"]) == [expected]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        collect_predictions(spark, model, [None, "", " 12 ?! 🙂"]) == [("und", 0)] * 3
    )
    assert collect_predictions(spark, model, ["日本"])[0][0] in ("de", "en")


def test_long_text_is_not_truncated(spark, model):
    text = "the cat " * 40_000 + "der Bär " * 90_000
    assert collect_predictions(spark, model, ["the", text, "cat"])[1] == ("de", 1)
    total_ngrams = sum(
        counts.sum() for _, _, counts in NGrams().sparse_counts(pa.array(["ab", text]))
    )
    assert total_ngrams == count_ngrams("ab").total() + count_ngrams(text).total()


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_model = train_language_model(
        make_labelled_df(spark, [("b", "same"), ("a", "same")])
    )
    assert collect_predictions(spark, tied_model, ["same"]) == [("a", 0.5)]
    assert collect_predictions(
        spark, train_language_model(make_labelled_df(spark, [])), ["same"]
    ) == [("und", 0)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(RequestError):
        train_language_model(
            make_labelled_df(spark, [(str(n), "x") for n in range(300)])
        )


def test_job_is_accurate_on_held_out_documents(spark, sample_data):
    held_out_df = queries.document_languages(spark, sample_data).where("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, sample_data, "documents"), "doc_id"
    )
    accuracy, row_count = labelled_df.agg(
        expr("avg(int(lang = lang_pred))"), count("*")
    ).first()
    assert accuracy > 0.98 and row_count > 250
