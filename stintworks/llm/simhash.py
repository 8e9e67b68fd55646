"""Detect near-duplicate texts with SimHash and an inverted index over fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index has
a posting list for each byte position and value. Within a list, only pairs with enough matching
bytes get an exact distance check. This filter produces no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, isnull, min_by, struct, xxhash64

from stintworks.errors import RequestError
from stintworks.llm.columns import passthrough_struct, text_digest, text_or_empty
from stintworks.llm.grouped import apply_per_group, get_shuffle_partitions
from stintworks.llm.tiles import (
    TILE_KEY,
    UnionFind,
    iter_pair_strips,
    assign_tiles,
    with_bucket_sizes,
    with_components,
)
from stintworks.operators.frames import union_all
from stintworks.operators.joins import lookup_join, split_by_bitmap_filter
from stintworks.session import default_setting
from stintworks.sources.workspace import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_POSTING_LIST_SIZE = 4096

_HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_VOTE_BATCH_SIZE = 2**15
_BATCH_BYTES = 2**20
_POSTING_LIST_KEY = ["positions", "values"]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash: a long with the bits set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each
    time. A text shorter than `shingle_words` is one shingle, and one without words hashes to zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its group.

    Null and empty texts have fingerprint zero and are matched normally. Duplicate rows are kept,
    null ids are ignored in the minimum, no other columns are read, and empty input gives no rows.
    """
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    return group_fingerprints(
        documents_df.select("doc_id", fingerprint_col), max_distance, max_list_size
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Group rows like `find_near_duplicate_groups`, using a precomputed `fingerprint` column.

    Equal fingerprints are indexed once. `max_list_size` limits the work per task without affecting
    the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise RequestError(
            f"The distance must be 0 to {_FINGERPRINT_BYTES - 1} bits, to leave a byte shared"
        )
    # Keep Arrow batches small: each batch of texts sent to Python has several off-heap copies.
    spark = fingerprints_df.sparkSession
    with default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        doc_nodes_df = written(
            fingerprints_df.select("doc_id", col("fingerprint").alias("node"))
        )
    nodes_df = written(
        doc_nodes_df.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    postings_df = union_all(
        _build_posting_lists(nodes_df.select("node"), max_distance, max_list_size)
    )
    tiles_df = assign_tiles(postings_df, max_list_size).repartition(
        get_shuffle_partitions(postings_df), *_POSTING_LIST_KEY, *TILE_KEY
    )
    find_edges = partial(_link_posting_list, max_distance=max_distance)
    edges_df = written(
        apply_per_group(
            [*_POSTING_LIST_KEY, *TILE_KEY],
            find_edges,
            "node long, root long",
            tiles_df,
        )
    )
    grouped_df = lookup_join(
        doc_nodes_df, with_components(nodes_df, edges_df), ["node"]
    )
    return grouped_df.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Rows are matched on text only, so distinct documents with equal or null ids are all kept. Null
    ids sort last, and ties are broken by row content. Empty input gives empty output.
    """
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", text_digest().alias("digest")
    )
    keyed_df = documents_df.select(
        passthrough_struct(documents_df), sort_key.alias("doc_id"), "text"
    )
    groups_df = find_near_duplicate_groups(keyed_df, shingle_words, max_distance)
    key_counts_df = groups_df.groupBy(
        "doc_id", expr("doc_id = component_id").alias("leads")
    ).count()
    duplicate_keys_df = written(key_counts_df.where("NOT leads OR count > 1"))
    candidates_df, unaffected_df = split_by_bitmap_filter(
        keyed_df.drop("text"), duplicate_keys_df, "doc_id.digest"
    )
    deduplicated_df = unaffected_df.unionByName(
        candidates_df.join(duplicate_keys_df, "doc_id", "left_anti")
    ).select("carried")
    tied_keys_df = duplicate_keys_df.where("leads")
    if not tied_keys_df.isEmpty():
        tied_groups = candidates_df.join(tied_keys_df, "doc_id", "left_semi").groupBy(
            "doc_id"
        )
        min_hash_row = min_by("carried", xxhash64(col("carried").cast("string")))
        deduplicated_df = deduplicated_df.union(
            tied_groups.agg(min_hash_row).drop("doc_id")
        )
    return deduplicated_df.select("carried.*")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_posting_lists(
    nodes_df: DataFrame, max_distance: int, max_list_size: int
) -> Iterator[DataFrame]:
    """Yield posting lists, keyed by byte `positions` and `values`, that cover all matching pairs.

    A matching pair's n-th shared byte is among its first n + d, so later positions are not indexed.
    A list longer than `max_list_size` is replaced by its intersections with the lists of the next
    shared byte, which keeps the work per fingerprint roughly constant as the corpus grows.
    """
    oversized_df = nodes_df.selectExpr("node", "0L AS positions", "-1 AS last")
    for shared_bytes in range(1, _FINGERPRINT_BYTES - max_distance + 1):
        max_position = max_distance + shared_bytes - 1
        postings_df = (
            oversized_df.selectExpr(
                "node",
                "positions",
                f"explode(sequence(last + 1, {max_position})) AS last",
            )
            .selectExpr(
                "node", "positions | shiftleft(255L, 8 * last) AS positions", "last"
            )
            .selectExpr("*", "node & positions AS values", f"{shared_bytes} AS shared")
        )
        sized_postings_df = written(with_bucket_sizes(postings_df, _POSTING_LIST_KEY))
        oversized_df = sized_postings_df.where(col("size") > max_list_size)
        if shared_bytes == _FINGERPRINT_BYTES - max_distance or oversized_df.isEmpty():
            yield sized_postings_df
            return
        yield sized_postings_df.where(col("size") <= max_list_size)


def _link_posting_list(tile: pa.Table, max_distance: int) -> pa.Table:
    fingerprints = tile["node"].to_numpy()
    bytes_by_position = (
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    )
    remaining_bytes = np.ascontiguousarray(
        bytes_by_position[tile["last"][0].as_py() + 1 :]
    )
    union_find = UnionFind(len(fingerprints))
    for rows, columns, pair_mask in iter_pair_strips(tile):
        shared_counts = np.full(pair_mask.shape, tile["shared"][0].as_py(), np.uint8)
        for values in remaining_bytes:
            shared_counts += (values[rows, None] == values[columns]).view(np.uint8)
        row_idx, col_idx = np.nonzero(
            pair_mask & (shared_counts >= _FINGERPRINT_BYTES - max_distance)
        )
        left, right = rows[row_idx], columns[col_idx]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        union_find.link(left[is_match], right[is_match])
    edges = pa.table({"node": fingerprints, "root": fingerprints[union_find.roots]})
    return edges.filter(fingerprints != fingerprints[union_find.roots])
