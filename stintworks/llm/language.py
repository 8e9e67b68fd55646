"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. The model is a matrix of log probabilities with
a row per language and a column per hash bucket, so its size does not depend on the corpus.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stintworks.errors import RequestError
from stintworks.llm.arrays import changes, iter_batch_slices
from stintworks.llm.columns import text_or_empty, expand_struct

UNDETERMINED = "und"
MAX_MODEL_CELLS = 2**25

_BATCH_BYTES = 2**17
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Hashes lowercased character n-grams of length 1 to `longest` into 2**`bits` buckets."""

    longest: int = 4
    bits: int = 17

    def sparse_counts(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse count matrix in bounded chunks of (row, bucket, count), in row order."""
        for batch_slice in iter_batch_slices(
            texts, _BATCH_BYTES, max_rows=2 ** (32 - self.bits)
        ):
            padded = [f" {text.lower()} " for text in texts[batch_slice].to_pylist()]
            code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
            rows = np.repeat(
                np.arange(len(padded), dtype=np.uint32), [*map(len, padded)]
            )
            for start in range(0, len(code_points), _BATCH_BYTES):
                window = slice(start, start + _BATCH_BYTES + self.longest - 1)
                ngram_cells = np.concatenate(
                    [*self._cells(code_points[window], rows[window])]
                )
                cells, counts = np.unique(ngram_cells, return_counts=True)
                cells = cells.astype(np.int64)
                yield batch_slice.start + (cells >> self.bits), cells & (
                    2**self.bits - 1
                ), counts

    def _cells(self, code_points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each n, yield bit-packed (row, bucket) indices of n-grams starting in this chunk."""
        hashes = np.ones(min(len(code_points), _BATCH_BYTES), np.uint32)
        for offset in range(self.longest):
            count = min(len(hashes), max(len(code_points) - offset, 0))
            hashes = (
                hashes[:count] ^ code_points[offset : offset + count]
            ) * _ODD_MULTIPLIER
            cells = rows[:count] << self.bits | hashes >> (32 - self.bits)
            yield cells[rows[:count] == rows[offset : offset + count]]
            hashes ^= hashes >> 15


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted languages with their log priors and per-bucket log probabilities."""

    features: NGrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\p{L}")
            log_joint = self._log_joint(texts.filter(has_letter))
            rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
            predictions[rows] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[rows] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _log_joint(self, texts: pa.Array) -> np.ndarray:
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for rows, buckets, counts in self.features.sparse_counts(texts):
            row_starts = np.flatnonzero(changes(rows))
            counts = counts.astype(float)
            for totals, weights in zip(log_likelihoods, self.log_probabilities):
                totals[rows[row_starts]] += np.add.reduceat(
                    weights[buckets] * counts, row_starts
                )
        return log_likelihoods + self.log_priors[:, None]


def train_language_model(
    labelled_df: DataFrame, features: NGrams = NGrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full `text` and `lang` label of each row, skipping rows where either is null.

    Rows are not deduplicated. Raises `RequestError` before building a model over `MAX_MODEL_CELLS`.
    """
    examples = labelled_df.select("lang", "text").dropna()
    max_languages = MAX_MODEL_CELLS >> features.bits
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise RequestError(
            f"More than {max_languages} languages need fewer than {features.bits} bits"
        )
    languages = list(doc_counts)
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, features=features, languages=languages),
        "cell int, count long",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((len(languages), 2**features.bits), smoothing)
    counts.ravel()[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    priors = np.array([*doc_counts.values()]) / max(sum(doc_counts.values()), 1)
    return LanguageModel(features, languages, np.log(priors), log_probabilities)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and its posterior `score`, using only the full `text`.

    Text that is null or has no letters gets `und` with score 0, as does all text if the model has
    no languages. Ties are broken by language name in ascending order.
    """
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    build_model = partial(
        LanguageModel, model.features, model.languages, model.log_priors
    )

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return build_model(broadcast_log_probs.value).predict(texts)

    return expand_struct(documents, predict(text_or_empty()))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], features: NGrams, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's non-zero n-gram counts per (language, bucket) cell."""
    totals = defaultdict(lambda: np.zeros(2**features.bits, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for _, buckets, counts in features.sparse_counts(texts):
                np.add.at(totals[language.as_py()], buckets, counts)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        cells = (languages.index(language) << features.bits | buckets).astype(np.int32)
        yield pa.record_batch({"cell": cells, "count": counts[buckets]})
