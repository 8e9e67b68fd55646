"""Find near-duplicate embeddings by binary code retrieval and exact cosine reranking.

Identical vectors are counted and deduplicated before indexing. Candidate pairs come from matching
codes (see `binary_codes`) in the Hamming tables, and full vectors are fetched only for candidates.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from stintworks.errors import RequestError
from stintworks.llm.arrays import to_binary_array, concat_ranges
from stintworks.llm.binary_codes import CodeIndex, learn_index, normalise_rows
from stintworks.llm.grouped import apply_per_group
from stintworks.llm.tiles import (
    TILE_KEY,
    UnionFind,
    iter_pair_strips,
    assign_tiles,
    with_bucket_sizes,
    with_components,
)
from stintworks.operators.joins import lookup_join
from stintworks.sources.workspace import written

THRESHOLD = 0.93
BLOCK_SIZE = 2048

# Substring length scales with the largest label, so at most about 2**9 vectors share a value. Rarer
# values are packed into cells of that size, and a task reads one cell at a time.
_CELL_BITS, _MIN_SUBSTRING_BITS = 9, 10
_MAX_CODED_WIDTH = 2048
_CELL = ["table", "cell"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = 0.995,
    sample_rows: int = 8192,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Link vectors with the same `label` whose float64 cosine similarity is at least `threshold`.

    Returns `vec_id`, `n_links`, `component_id` (the minimum id in the connected component) and
    `kept` (whether that is the row's own id) for each row. All vectors are indexed, using codes
    trained on at most `sample_rows` of them. There are no false positives, and pairs exactly at the
    threshold are found with a probability of about `recall`.

    Rows with a null id or label are never linked, nor are vectors that are null, empty, all zero or
    contain a non-finite value. Vectors of different dimensions do not match. Duplicate rows link to
    each other, other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise RequestError("The threshold and the recall must lie between 0 and 1")
    prepared = _prepare_embeddings(embeddings)
    grouped = prepared.where("digest IS NOT NULL").groupBy(
        "digest", "kind", "embedding"
    )
    deduplicated = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    vectors = written(deduplicated.withColumn("node", monotonically_increasing_id()))

    index = _fit_index(vectors, threshold, recall, sample_rows)
    links = written(_links(vectors, index, threshold, block_size))
    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = with_components(vectors.drop("embedding"), links).join(
        link_counts, "node", "left"
    )
    return lookup_join(
        prepared.select("vec_id", "digest"), nodes, ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def count_links_brute_force(
    queries: DataFrame,
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `vec_id` and exact `n_links` for a subset of `embeddings`, as a recall baseline.

    Every query block is compared with every corpus block, so the cost is that of a cross join.
    """
    query_df, corpus_df = (
        _prepare_embeddings(df).where("digest IS NOT NULL")
        for df in (queries, embeddings)
    )
    counts = {"asked": query_df.count(), "stored": corpus_df.count()}
    n_blocks = {
        side: max(1, math.ceil(count / block_size)) for side, count in counts.items()
    }

    def assign_block_pairs(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.selectExpr(
            "vec_id",
            "kind",
            "embedding",
            f"pmod(hash(vec_id), {n_blocks[side]}) AS {side}",
            f"explode(sequence(0, {n_blocks[other_side] - 1})) AS {other_side}",
        )

    def count_links(left: pa.Table, right: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_matrix(
            pa.concat_tables([left.select(["embedding"]), right.select(["embedding"])])
        )
        is_match = unit_vectors[: len(left)] @ unit_vectors[len(left) :].T >= threshold
        is_match &= left["kind"].to_numpy()[:, None] == right["kind"].to_numpy()
        is_match &= left["vec_id"].to_numpy()[:, None] != right["vec_id"].to_numpy()
        return pa.table({"vec_id": left["vec_id"], "n_links": is_match.sum(axis=1)})

    sides = assign_block_pairs(query_df, "asked", "stored"), assign_block_pairs(
        corpus_df, "stored", "asked"
    )
    partial_counts = apply_per_group(
        [*n_blocks], count_links, "vec_id long, n_links long", *sides
    )
    return partial_counts.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key `kind` and, for valid vectors, a 128-bit `digest`."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    is_valid = (
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero
    )
    hashes = (
        xxhash64(lit(name), "label", "embedding").alias(name)
        for name in ("low", "high")
    )
    return embeddings.select(
        col("vec_id").cast("long"),
        "embedding",
        xxhash64("label", size("embedding")).alias("kind"),
        when(is_valid, struct(*hashes)).alias("digest"),
    )


def _to_unit_matrix(table: pa.Table, dim: int | None = None) -> np.ndarray:
    """Return a matrix of unit vectors, padded or wrapped to `dim` (default: the maximum length)."""
    vectors = table["embedding"].combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    dim = dim or lengths.max(initial=1)
    flat_indices = np.repeat(np.arange(len(lengths)) * dim, lengths)
    flat_indices += concat_ranges(np.zeros_like(lengths), lengths) % dim
    values = np.bincount(flat_indices, vectors.flatten().to_numpy(), len(lengths) * dim)
    return normalise_rows(values.astype(float).reshape(-1, dim))


def _fit_index(
    vectors: DataFrame, threshold: float, recall: float, sample_rows: int
) -> CodeIndex:
    group_sizes = vectors.groupBy("kind").count()
    total, max_group_size = group_sizes.agg(F.sum("count"), F.max("count")).first()
    if not total:
        return CodeIndex(np.zeros(1), np.zeros((1, 0)), tables=1, radius=0)
    presampled = vectors.where(pmod("digest.low", lit(total)) < 2 * sample_rows)
    sample = (
        presampled.orderBy("digest.high")
        .limit(sample_rows)
        .select("embedding")
        .toArrow()
    )
    modal_dim = pc.mode(pc.list_value_length(sample["embedding"]))[0]["mode"].as_py()
    bits = max(_MIN_SUBSTRING_BITS, max_group_size.bit_length() - _CELL_BITS)
    return learn_index(
        _to_unit_matrix(sample, min(modal_dim, _MAX_CODED_WIDTH)),
        threshold,
        recall,
        bits,
    )


def _links(
    vectors: DataFrame, index: CodeIndex, threshold: float, block_size: int
) -> DataFrame:
    """Return each linked node's matching row count (`partners`) and union-find `root` per tile."""

    @arrow_udf("binary")
    def encode(embedding: pa.Array) -> pa.Array:
        codes = index.encode(
            _to_unit_matrix(pa.table({"embedding": embedding}), len(index.centre))
        )
        return to_binary_array(codes.ravel(), np.arange(len(codes) + 1) * index.tables)

    substring_bytes = index.substring_type.itemsize
    substring = F.substring("code", col("table") * substring_bytes + 1, substring_bytes)
    n_cells = (vectors.count() >> _CELL_BITS) + 1
    postings = (
        written(vectors.select("node", "kind", encode("embedding").alias("code")))
        .withColumn("table", explode(sequence(lit(0), lit(index.tables - 1))))
        .withColumn("cell", pmod(xxhash64("kind", substring), lit(n_cells)))
    )
    tiled = assign_tiles(with_bucket_sizes(postings, _CELL), block_size)
    candidates = apply_per_group(
        [*_CELL, *TILE_KEY],
        partial(_retrieve_candidates, index=index),
        tiled.schema,
        tiled,
    )
    candidate_vectors = candidates.join(
        vectors.select("node", "copies", "embedding"), "node"
    )
    rerank = partial(_rerank, index=index, threshold=threshold)
    return apply_per_group(
        [*_CELL, *TILE_KEY],
        rerank,
        "node long, partners long, root long",
        candidate_vectors,
    )


def _iter_candidate_pairs(
    tile: pa.Table, index: CodeIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within the Hamming radius whose first collision is in this tile's hash table."""
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), index.substring_type)
    codes = codes.reshape(len(tile), index.tables)
    *earlier, current = codes.T[: tile["table"][0].as_py() + 1]
    kinds = tile["kind"].to_numpy()
    for rows, columns, mask in iter_pair_strips(tile):
        mask &= (current[rows, None] == current[columns]) & (
            kinds[rows, None] == kinds[columns]
        )
        for substrings in earlier:
            mask &= substrings[rows, None] != substrings[columns]
        row_idx, col_idx = np.nonzero(mask)
        left, right = rows[row_idx], columns[col_idx]
        within_radius = (
            np.bitwise_count(codes[left] ^ codes[right]).sum(axis=1) <= index.radius
        )
        yield left[within_radius], right[within_radius]


def _retrieve_candidates(tile: pa.Table, index: CodeIndex) -> pa.Table:
    has_candidate = np.zeros(len(tile), bool)
    for left, right in _iter_candidate_pairs(tile, index):
        has_candidate[left] = has_candidate[right] = True
    return tile.filter(has_candidate)


def _rerank(tile: pa.Table, index: CodeIndex, threshold: float) -> pa.Table:
    unit_vectors = _to_unit_matrix(tile)
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for left, right in _iter_candidate_pairs(tile, index):
        unique_left, inverse = np.unique(left, return_inverse=True)
        is_match = (unit_vectors[unique_left] @ unit_vectors.T)[
            inverse, right
        ] >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    nodes = tile["node"].to_numpy()
    links = pa.table(
        {"node": nodes, "partners": link_counts, "root": nodes[union_find.roots]}
    )
    return links.filter(link_counts > 0)
