"""Greedy matching routine that runs in Python workers on the executors."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def greedy_match_batches(
    batches: Iterator[pa.RecordBatch], row_limit: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose `claims` do not overlap those of an earlier kept row in the same `chain`.

    Only the first `row_limit` rows of each chain are considered.
    """
    current_chain, rows_seen, claimed = None, 0, set()
    for batch in batches:
        keep_mask = []
        for chain, claims in zip(
            batch["chain"].to_pylist(), batch["claims"].to_pylist()
        ):
            if chain != current_chain:
                current_chain = chain
                rows_seen = 0
                claimed = set()
            rows_seen += 1
            keep_mask.append(rows_seen <= row_limit and claimed.isdisjoint(claims))
            if keep_mask[-1]:
                claimed.update(claims)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))
