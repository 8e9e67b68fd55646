"""Exact substring deduplication: remove byte ranges that also occur in an earlier document.

The corpus is too large for a single suffix array, so it is sharded such that all occurrences of a
window are co-located (see `anchors`), and each shard is indexed separately (see `bwt`):

1. Hash-partition documents into groups of a few megabytes, salting duplicate ids. For documents
   with a unique id, this is the only shuffle of the full text. Exact duplicates add no new windows,
   so only the first occurrence of each text is indexed.
2. Count anchors per group, then sum the counts. An anchor that occurs once cannot be part of a
   duplicate window, which prunes most of the text.
3. Shuffle each group's distinct fragments around the remaining anchors to the anchor's shard.
   Fragments of skewed anchors are split into single windows and distributed across all shards.
4. Within each shard, find identical windows by backward extension on the Burrows-Wheeler transform,
   and flag the windows of each fragment that also occur in an earlier document.
5. Remove the flagged windows from each group's texts.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from stintworks.errors import RequestError
from stintworks.llm.anchors import MIN_WINDOW, JoinedTexts, Runs
from stintworks.llm.arrays import (
    to_binary_array,
    changes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from stintworks.llm.bwt import label_windows
from stintworks.llm.columns import text_digest, text_or_empty
from stintworks.llm.grouped import apply_per_group, get_shuffle_partitions
from stintworks.llm.repeats import salt_duplicate_keys
from stintworks.operators.frames import union_all
from stintworks.operators.joins import lookup_join
from stintworks.sources.workspace import written

GROUP_BYTES = 4 * 2**20

_SHARDS_PER_GROUP = 16
_GROUPS_PER_BUCKET = 4
_MIN_GROUPS_PER_PARTITION = 2
_BYTES_PER_ROW = 64
_BYTES_PER_SKEWED_RUN = 256
_MAX_ID = 2**63 - 1

_ANCHOR_COUNTS_SCHEMA = "bucket int, group int, marks array<int>, runs array<int>"
_SHARED_ANCHORS_SCHEMA = "group int, anchor long, crowded boolean"
_FRAGMENTS_SCHEMA = "shard int, doc_id long, group int, number int, fragment binary"
_REPEATS_SCHEMA = "group int, number int, repeated long"
_DEDUPLICATED_TEXTS_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    documents: DataFrame, min_length: int = 50, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every window of `min_length` bytes that also occurs under a smaller `doc_id`.

    Returns one row per input row: `doc_id`, the original length `n_bytes`, the removed `spans` as
    (start, end) byte offsets, and the remainder both as `kept` bytes and as `text`, where partially
    removed characters become U+FFFD. Other columns are not read. Windows are matched against the
    original input, may overlap, and never cross document boundaries.

    Null text is treated as empty. Duplicates within a document, or across rows with the same
    `doc_id`, are retained. Null ids sort last, and empty input gives empty output. `group_bytes`
    controls per-task memory and does not affect the result.
    """
    if min_length < MIN_WINDOW:
        raise RequestError(f"Passages must be at least {MIN_WINDOW} bytes long")
    texts_df = documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    salted_df = salt_duplicate_keys(texts_df, "doc_id")
    rank = coalesce("doc_id", lit(_MAX_ID)).alias("doc_id")
    row_bytes = octet_length("text") + _BYTES_PER_ROW
    digests_df = written(
        salted_df.select(
            rank, "salt", text_digest().alias("digest"), row_bytes.alias("size")
        )
    )
    total_bytes = digests_df.agg(F.sum("size")).first()[0] or 0
    partition_count = get_shuffle_partitions(documents)
    group_count = max(
        math.ceil(total_bytes / group_bytes),
        _MIN_GROUPS_PER_PARTITION * partition_count,
    )
    steps = _PassageDedupSteps(
        min_length,
        buckets=total_bytes // (group_bytes * _GROUPS_PER_BUCKET) + 1,
        shards=(total_bytes // group_bytes + 1) * _SHARDS_PER_GROUP,
        crowded_runs=group_bytes // _BYTES_PER_SKEWED_RUN,
    )

    group_id = pmod(xxhash64(rank, "salt"), lit(group_count)).cast("int").alias("group")

    def repartition(*dfs: DataFrame, key: str = "group") -> DataFrame:
        return union_all(dfs).repartitionById(partition_count, key)

    groups_df = repartition(
        salted_df.select("doc_id", col("text").cast("binary"), group_id)
    )
    duplicates_df = _find_exact_duplicates(
        digests_df.select("doc_id", "digest", group_id)
    )
    counts_df = apply_per_group(
        ["group"],
        steps.count_anchors,
        _ANCHOR_COUNTS_SCHEMA,
        groups_df,
        repartition(duplicates_df),
    )
    anchors_df = apply_per_group(
        ["bucket"],
        steps.find_shared,
        _SHARED_ANCHORS_SCHEMA,
        repartition(counts_df, key="bucket"),
    )
    fragments_df = apply_per_group(
        ["group"],
        steps.send_fragments,
        _FRAGMENTS_SCHEMA,
        groups_df,
        repartition(duplicates_df, anchors_df),
    )
    matches_df = apply_per_group(
        ["shard"],
        steps.match_windows,
        _REPEATS_SCHEMA,
        repartition(fragments_df, key="shard"),
    )
    deduplicated_df = apply_per_group(
        ["group"],
        steps.cut_texts,
        _DEDUPLICATED_TEXTS_SCHEMA,
        groups_df,
        repartition(duplicates_df, anchors_df, matches_df),
    )
    return deduplicated_df.withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )


def _find_exact_duplicates(digests_df: DataFrame) -> DataFrame:
    """Return, per `group`, each `copy_id` whose texts in that group all occur under a smaller id."""
    originals_df = digests_df.groupBy("digest").agg(F.min("doc_id").alias("original"))
    is_duplicate = bool_and(col("doc_id") > col("original")).alias("is_copy")
    flagged_df = (
        lookup_join(digests_df, originals_df, ["digest"])
        .groupBy("doc_id", "group")
        .agg(is_duplicate)
    )
    return flagged_df.where("is_copy").selectExpr("group", "doc_id AS copy_id")


class _DocumentGroup(NamedTuple):
    """A group's documents sorted by id, with the anchored runs of the non-duplicate documents."""

    ids: pa.ChunkedArray
    ranks: np.ndarray
    is_copy: np.ndarray
    texts: JoinedTexts
    runs: Runs


class _Fragments(NamedTuple):
    """A group's fragment occurrences, each with its document id and index into `contents`."""

    occurrences: Runs
    doc_ids: np.ndarray
    numbers: np.ndarray
    contents: list[bytes]
    first_occurrence: np.ndarray


@dataclass(frozen=True)
class _PassageDedupSteps:
    """Deduplication steps, each applied to one document group, anchor bucket or shard."""

    width: int
    buckets: int
    shards: int
    crowded_runs: int

    def count_anchors(self, documents: pa.Table, duplicates: pa.Table) -> pa.Table:
        runs = self._read(documents, duplicates).runs
        anchors, counts = np.unique(self._shorten(runs.key), return_counts=True)
        bucket_starts = np.flatnonzero(changes(anchors >> 32))
        offsets = np.append(bucket_starts, len(anchors))
        return pa.table(
            {
                "bucket": (anchors[bucket_starts] >> 32).astype(np.int32),
                "group": pa.repeat(documents["group"][0], len(bucket_starts)),
                "marks": to_list_array(anchors.astype(np.int32), offsets),
                "runs": to_list_array(counts.astype(np.int32), offsets),
            }
        )

    def find_shared(self, counts: pa.Table) -> pa.Table:
        fingerprints = _flatten_to_numpy(counts["marks"])
        _, anchor_indices = np.unique(fingerprints, return_inverse=True)
        totals = np.bincount(anchor_indices, _flatten_to_numpy(counts["runs"]))[
            anchor_indices
        ]
        shared_indices = np.flatnonzero(totals > 1)
        row_indices = pc.list_parent_indices(
            counts["marks"].combine_chunks()
        ).to_numpy()[shared_indices]
        anchors = (
            fingerprints[shared_indices].view(np.uint32).astype(np.int64)
            | counts["bucket"][0].as_py() << 32
        )
        is_skewed = totals[shared_indices] > self.crowded_runs
        group_ids = counts["group"].take(row_indices)
        return pa.table({"group": group_ids, "anchor": anchors, "crowded": is_skewed})

    def send_fragments(self, documents: pa.Table, side_inputs: pa.Table) -> pa.Table:
        fragments = self._fragments(self._read(documents, side_inputs), side_inputs)
        keys = fragments.occurrences.key[fragments.first_occurrence]
        return pa.table(
            {
                "shard": (keys % self.shards).astype(np.int32),
                "doc_id": fragments.doc_ids[fragments.first_occurrence],
                "group": pa.repeat(documents["group"][0], len(keys)),
                "number": np.arange(len(keys), dtype=np.int32),
                "fragment": pa.array(fragments.contents, pa.binary()),
            }
        )

    def match_windows(self, shard: pa.Table) -> pa.Table:
        """Return a bitmask per fragment of the windows that also occur in an earlier document."""
        doc_ids = shard["doc_id"].to_numpy()
        encoded = shard["fragment"].combine_chunks().dictionary_encode()
        content_ids = encoded.indices.to_numpy()
        dictionary = encoded.dictionary
        lengths = pc.binary_length(dictionary).to_numpy().astype(np.int64)
        data = np.frombuffer(dictionary.buffers()[2], np.uint8, lengths.sum())
        labels = label_windows(data, lengths, self.width)

        window_counts = lengths - self.width + 1
        min_doc_ids = _min_per_label(doc_ids, content_ids)
        window_doc_ids = np.repeat(min_doc_ids, window_counts)
        is_duplicate = _min_per_label(window_doc_ids, labels)[labels] < window_doc_ids
        bits = is_duplicate.astype(np.int64) << concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        content_masks = np.add.reduceat(bits, lengths_to_offsets(window_counts)[:-1])
        duplicate_masks = np.where(
            doc_ids > min_doc_ids[content_ids], -1, content_masks[content_ids]
        )
        matches = shard.select(["group", "number"]).append_column(
            "repeated", pa.array(duplicate_masks)
        )
        return matches.filter(duplicate_masks != 0)

    def cut_texts(self, documents: pa.Table, side_inputs: pa.Table) -> pa.Table:
        group = self._read(documents, side_inputs)
        ids = group.ids
        texts = group.texts
        fragments = self._fragments(group, side_inputs)
        matches = side_inputs.select(["number", "repeated"]).drop_null()
        masks = np.zeros(len(fragments.contents), np.int64)
        masks[matches["number"].to_numpy()] = matches["repeated"].to_numpy()
        first_doc_ids = fragments.doc_ids[fragments.first_occurrence][fragments.numbers]
        masks = np.where(
            fragments.doc_ids > first_doc_ids, -1, masks[fragments.numbers]
        )
        starts, ends = self._spans(group, fragments.occurrences, masks)

        row_indices = texts.text_at(starts)
        span_offsets = np.searchsorted(row_indices, np.arange(len(ids) + 1))
        boundaries = np.stack([starts, ends], axis=1).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        output_offsets = texts.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        doc_starts = texts.offsets[row_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": ids,
                "n_bytes": np.diff(texts.offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    np.frombuffer(texts.data, np.uint8)[keep_mask], output_offsets
                ),
            }
        )

    def _shorten(self, keys: np.ndarray) -> np.ndarray:
        """Reduce anchor keys to a bucket id (high 32 bits) and a fingerprint (low 32 bits)."""
        return keys % (self.buckets << 32)

    def _read(self, documents: pa.Table, side_inputs: pa.Table) -> _DocumentGroup:
        sorted_docs = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        ranks = sorted_docs["doc_id"].fill_null(_MAX_ID).to_numpy()
        is_duplicate = np.isin(ranks, side_inputs["copy_id"].drop_null().to_numpy())
        texts = JoinedTexts.of(sorted_docs["text"].to_pylist(), self.width)
        runs = texts.anchored_runs()
        non_duplicate_runs = runs.where(~is_duplicate[texts.text_at(runs.start)])
        return _DocumentGroup(
            sorted_docs["doc_id"], ranks, is_duplicate, texts, non_duplicate_runs
        )

    def _fragments(self, group: _DocumentGroup, shared_anchors: pa.Table) -> _Fragments:
        """Extract fragments with order-independent ids, so `send_fragments` and `cut_texts` agree."""
        texts, runs = group.texts, group.runs
        anchor_indices = pc.index_in(self._shorten(runs.key), shared_anchors["anchor"])
        is_shared = anchor_indices.is_valid().to_numpy(zero_copy_only=False)
        is_skewed = (
            shared_anchors["crowded"].take(anchor_indices.drop_null()).to_numpy()
        )
        occurrences = texts.fragments(runs.where(is_shared), is_skewed)

        content_to_id: dict[bytes, int] = {}
        bounds = zip(
            occurrences.start.data,
            (occurrences.start + occurrences.windows + self.width - 1).data,
        )
        content_ids = np.fromiter(
            (
                content_to_id.setdefault(texts.data[start:end], len(content_to_id))
                for start, end in bounds
            ),
            np.int64,
        )
        doc_ids = group.ranks[texts.text_at(occurrences.start)]
        first_indices = np.flatnonzero(changes(np.maximum.accumulate(content_ids)))
        return _Fragments(
            occurrences, doc_ids, content_ids, list(content_to_id), first_indices
        )

    def _spans(
        self, group: _DocumentGroup, fragments: Runs, masks: np.ndarray
    ) -> np.ndarray:
        """Merge each text's duplicate windows into maximal spans and return their starts and ends."""
        offsets = group.texts.offsets
        matched_indices = np.flatnonzero(masks)
        window_counts = fragments.windows[matched_indices]
        bit_positions = concat_ranges(np.zeros_like(window_counts), window_counts)
        is_duplicate = (
            np.repeat(masks[matched_indices], window_counts) >> bit_positions & 1
        ).astype(bool)
        starts = concat_ranges(fragments.start[matched_indices], window_counts)[
            is_duplicate
        ]
        is_span_start = changes(group.texts.text_at(starts))
        is_span_start[1:] |= np.diff(starts) > self.width
        passage_spans = [
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)] + self.width,
        ]
        duplicate_docs = np.flatnonzero(
            group.is_copy & (np.diff(offsets) >= self.width)
        )
        return np.sort(
            np.hstack(
                [passage_spans, [offsets[duplicate_docs], offsets[duplicate_docs + 1]]]
            )
        )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _min_per_label(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    min_values = np.full(labels.max() + 1, _MAX_ID)
    np.minimum.at(min_values, labels, values)
    return min_values
