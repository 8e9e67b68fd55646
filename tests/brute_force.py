"""Brute-force reference implementations of the algorithms in plain Python."""

from collections import Counter
from itertools import combinations


def resolve_duplicates(keys_by_row: dict) -> dict:
    """Map each row, in sorted order, to a canonical row by its first matching key, or to itself."""
    canonical_rows, canonical_by_row = [], {}
    for row in sorted(keys_by_row):
        matches = [
            candidate
            for key_index, key in enumerate(keys_by_row[row])
            for candidate in canonical_rows
            if key is not None and keys_by_row[candidate][key_index] == key
        ]
        canonical_by_row[row] = matches[0] if matches else row
        if not matches:
            canonical_rows.append(row)
    return canonical_by_row


def get_natural_keys(table: str, row: dict) -> tuple:
    if table == "drivers":
        name = row["driver_name"]
        return row["abbrevation"] or None, (
            (name, row["driver_number"]) if name else None
        )
    return tuple(row[name] for name in ("circuit_name", "team_name") if name in row)


def assign_unique_ids(source_id_pairs) -> dict:
    """Map each (source, id) to its original id or, on a collision, the highest id so far plus 1."""
    new_ids, used_ids, max_id = {}, set(), None
    for source, old_id in sorted(source_id_pairs):
        new_id = max_id + 1 if old_id in used_ids else old_id
        max_id = new_id if max_id is None else max(max_id, new_id)
        new_ids[source, old_id] = new_id
        used_ids.add(new_id)
    return new_ids


def count_itemsets(baskets) -> Counter:
    counts = Counter()
    for basket, frequency in Counter(
        tuple(sorted(basket)) for basket in baskets
    ).items():
        for size in range(1, len(basket) + 1):
            counts.update(dict.fromkeys(combinations(basket, size), frequency))
    return counts


def area_under_roc(scores, labels) -> float:
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)
