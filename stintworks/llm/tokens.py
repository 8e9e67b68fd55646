"""Tokenize documents and conversations into training examples.

Token ids are a binary column of little-endian unsigned 32-bit integers, which Spark shuffles and
slices as one value and a trainer reads with `numpy.frombuffer(ids, "<u4")`. A `loss_mask` has a 1
for each token included in the loss and a 0 otherwise; a null mask includes every token.
"""

import os
import string
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    repeat,
    sort_array,
    when,
)
from tokenizers import Tokenizer

from stintworks.llm.arrays import to_binary_array, iter_batch_slices
from stintworks.llm.columns import text_or_empty

ID_BYTES = 4
TURNS_PER_EXAMPLE = 256

_BATCH_BYTES = 32 * 2**20
_WORDS_PER_CALL = 256
# Letters followed by optional punctuation. The last letter must stay a letter after normalisation.
_PLAIN_WORD = r"^\pL*[A-Za-zÀ-ÖØ-öø-ÿΑ-ΡΣ-ωА-я][[:punct:]]*$"


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` file on the driver, and the end-of-sequence (EOS) id appended to every text.

    Set `word_by_word` if the tokenizer drops whitespace and never merges across it or between
    letters and punctuation. Each distinct word is then encoded once per batch, giving the same ids.
    """

    file: str
    end_id: int
    word_by_word: bool = False

    def encoder(self, spark: SparkSession) -> Callable[[Column], Column]:
        """Return a function that encodes a text column as token ids and appends the EOS id."""
        tokenizer_broadcast = spark.sparkContext.broadcast(
            Path(self.file).read_text(encoding="utf-8")
        )
        encode = _Encoder.by_word if self.word_by_word else _Encoder.whole
        eos_bytes = serialise_ids([self.end_id])

        @arrow_udf("binary")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(tokenizer_broadcast.value)
            for texts in batches:
                chunks = [
                    encode(encoder, texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts, _BATCH_BYTES)
                ]
                yield pc.binary_join_element_wise(
                    pa.concat_arrays(chunks), eos_bytes, b""
                )

        return lambda text: token_ids(make_valid_utf8(text))


def serialise_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def token_count(ids: Column) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(ids) / ID_BYTES).cast("int")


def concat_ids(chunks: Column) -> Column:
    """Concatenate an array of packed token ids into one binary value."""
    return aggregate(chunks, lit(b""), lambda acc, chunk: concat(acc, chunk))


def tokenize_documents(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `ids` and a null `loss_mask` per row. Null or empty text gives only EOS."""
    ids = vocabulary.encoder(documents_df.sparkSession)(text_or_empty())
    return documents_df.select(
        "doc_id", ids.alias("ids"), expr("STRING(NULL) AS loss_mask")
    )


def tokenize_conversations(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Return `conv_id`, `part`, `ids` and `loss_mask`, with turns in order and EOS after each.

    Only turns from `loss_roles` count towards the loss. A new `part` starts every 256 turn numbers,
    so a very long conversation is never collected into one row. Rows are deduplicated, ties on turn
    number are ordered by role and text, a null turn number is 0, and null text is treated as empty.
    """
    distinct_df = turns_df.select(
        "conv_id",
        coalesce("turn", lit(0)).alias("turn"),
        "role",
        text_or_empty().alias("text"),
    ).distinct()
    encoded_df = distinct_df.withColumn(
        "ids", vocabulary.encoder(turns_df.sparkSession)(col("text"))
    )
    loss_flag = when(col("role").isin(*loss_roles), "1").otherwise("0")
    mask = repeat(loss_flag, token_count(col("ids"))).alias("mask")
    grouped_turns = encoded_df.groupBy(
        "conv_id", floor(col("turn") / TURNS_PER_EXAMPLE).alias("part")
    )
    sorted_turns = sort_array(
        collect_list(F.struct("turn", "role", "text", "ids", mask))
    )
    return grouped_turns.agg(sorted_turns.alias("turns")).select(
        "conv_id",
        "part",
        concat_ids(col("turns.ids")).alias("ids"),
        array_join("turns.mask", "").alias("loss_mask"),
    )


class _Encoder:
    """A per-task tokenizer that encodes Arrow text arrays as packed token ids."""

    def __init__(self, tokenizer_json: str):
        # Spark gives a task one core, so the tokenizer must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [serialise_ids(self._ids(text.as_py())) for text in texts], pa.binary()
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        ids = _encode_distinct(words.flatten(), self._words)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), None)
        remainders = pc.if_else(
            is_plain, pc.replace_substring_regex(words, "^[^[:punct:]]+", ""), words
        )
        ids = _encode_distinct(stems, self._stems), _encode_distinct(
            remainders, self.whole
        )
        return pc.binary_join_element_wise(*ids, b"", null_handling="replace")

    def _stems(self, stems: pa.Array) -> pa.Array:
        """Encode a batch of stems per tokenizer call and split the ids at end-of-word tokens."""
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(stems), _WORDS_PER_CALL):
            batch = stems[start : start + _WORDS_PER_CALL]
            ids = np.frombuffer(
                serialise_ids(self._ids(" ".join(batch.to_numpy(False)))), "<u4"
            )
            end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
            is_aligned = len(end_offsets) == len(batch)
            chunks.append(
                to_binary_array(ids, np.append(0, end_offsets))
                if is_aligned
                else self.whole(batch)
            )
        return pa.concat_arrays(chunks)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _encode_distinct(
    values: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)
