import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stintworks.errors import RequestError
from stintworks.llm import queries
from stintworks.llm.packing import (
    SequenceLimits,
    build_sequences,
    split_examples,
    dot_product_packing,
    pack_pieces,
)
from stintworks.llm.tokens import (
    tokenize_conversations,
    tokenize_documents,
    serialise_ids,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_prose,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_word_vocabulary()


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.file)
    return lambda text: serialise_ids(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    )


def validate_and_group_sequences(pieces, limits):
    """Group pieces by sequence ID, asserting each sequence is contiguous and within all limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert total_tokens <= limits.tokens and len(sequence_pieces) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence_pieces) <= limits.loss_tokens
    return sequences


def test_dot_product_packing_pairs_items_with_complementary_demands():
    # Longest-first packing would pair the two items with no loss tokens and need three bins.
    demands = np.array([[5, 5, 4, 4], [1, 1, 1, 1], [0, 0, 4, 4]])
    bins, offsets = dot_product_packing(demands, np.array([10, 2, 4]))
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [4, 4, 0, 0])


@pytest.mark.parametrize("word_by_word", [True, False])
def test_token_ids_match_reference_tokenizer(spark, vocabulary, ids_of, word_by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 3000,
        generate_prose(1, 900),
        "it's. a\x01 \u0958. \u0958a. İt, J\u030c!",
    ]
    configured_vocabulary = replace(vocabulary, word_by_word=word_by_word)
    examples_df = tokenize_documents(
        make_documents(spark, texts), configured_vocabulary
    )
    assert [row.ids for row in sorted(examples_df.collect())] == [*map(ids_of, texts)]


def test_packing_round_trips_every_document_copy(spark, vocabulary, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(2, 30_000),
        *(generate_prose(n, n) for n in range(1, 80)),
        *["same"] * 40,
    ]
    doc_ids = [None, *range(len(texts) - 41), *[999] * 40]
    limits = SequenceLimits(tokens=250, segments=4, loss_tokens=250)
    pieces_df = split_examples(
        tokenize_documents(make_documents(spark, texts, doc_ids), vocabulary), limits
    )
    packed_df = pack_pieces(pieces_df, limits, pool_size=100)
    packed_pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in build_sequences(packed_df, limits).collect()
    }
    for sequence_id, sequence_pieces in validate_and_group_sequences(
        packed_pieces, limits
    ).items():
        num_tokens = sum(piece.length for piece in sequence_pieces)
        sequence = sequences[sequence_id]
        padded_length = num_tokens if num_tokens.bit_count() == 1 else 250
        assert len(sequence.ids) == 4 * padded_length
        assert sequence.loss_mask == ("1" * num_tokens).ljust(padded_length, "0")

    restored = defaultdict(bytes)
    for piece in sorted(packed_pieces, key=lambda piece: piece.start):
        span = slice(4 * piece.offset, 4 * (piece.offset + piece.length))
        restored[piece.doc_id, piece.copy] += sequences[piece.sequence_id].ids[span]
    assert Counter(
        (doc_id, token_ids) for (doc_id, _), token_ids in restored.items()
    ) == Counter(zip(doc_ids, map(ids_of, texts)))
    repacked_df = pack_pieces(pieces_df.repartition(3), limits, pool_size=100)
    assert Counter(repacked_df.collect()) == Counter(packed_pieces)


def test_loss_mask_covers_only_assistant_turns(spark, vocabulary, ids_of):
    # These conversation turns are synthetic test data.
    rows = [(1, 1, "assistant", "b c"), *[(1, 0, "user", "a")] * 2, (1, 2, None, None)]
    int_type, string_type = pa.int64(), pa.string()
    turns_df = make_df(
        spark, rows, conv_id=int_type, turn=int_type, role=string_type, text=string_type
    )
    assert tokenize_conversations(turns_df, vocabulary).collect() == [
        (1, 0, ids_of("a") + ids_of("b c") + ids_of(""), "001110")
    ]


def test_conversation_sequence_count_is_near_lower_bound(
    spark, sample_data, vocabulary
):
    limits = SequenceLimits(tokens=2048, segments=8, loss_tokens=1280)
    turns_df = queries.read_table(spark, sample_data, "conversations")
    pieces_df = split_examples(tokenize_conversations(turns_df, vocabulary), limits)
    packed_pieces = pack_pieces(pieces_df, limits, key=["conv_id", "part"]).collect()
    assert all(
        piece.loss_tokens == piece.loss_mask.count("1") for piece in packed_pieces
    )
    lower_bound = max(
        sum(piece.length for piece in packed_pieces) / limits.tokens,
        len(packed_pieces) / limits.segments,
        sum(piece.loss_tokens for piece in packed_pieces) / limits.loss_tokens,
        # No two pieces that each use more than half of a limit can share a sequence.
        sum(2 * piece.loss_tokens > limits.loss_tokens for piece in packed_pieces),
    )
    assert (
        len(validate_and_group_sequences(packed_pieces, limits))
        <= 1.06 * lower_bound + 1
    )


def test_rejects_pieces_exceeding_limits(spark, vocabulary):
    pieces_df = split_examples(
        tokenize_documents(make_documents(spark, ["a b c"]), vocabulary)
    )
    with pytest.raises(RequestError):
        pack_pieces(pieces_df, SequenceLimits(tokens=2))


def test_job_packs_every_token_once_with_little_padding(spark, sample_data, ids_of):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_stored_rows(sample_data, "documents")
    }
    pieces = queries.packed_documents(spark, sample_data).collect()
    token_counts = Counter()
    for piece in sorted(pieces):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, 4 * piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids),
        )
        token_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[4 * piece.start : 4 * token_counts[piece.doc_id]]
        )
    assert token_counts == {doc_id: len(ids) // 4 for doc_id, ids in ids_by_doc.items()}
    assert token_counts.total() > 0.99 * 4096 * len(
        validate_and_group_sequences(pieces, SequenceLimits())
    )
