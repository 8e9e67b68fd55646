"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Straße İstanbul ΣΊΣΥΦΟΣ é ́ 日本語 🙂🙂 no break line\x1fend\x00zero",
    "it's 'd <|endoftext|> 12345 !!! ###",
]

_SYLLABLES = "ba co di fu ga he ki lo mu na pe qui ro su ta ve wi xo yu ze".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate a punctuated paragraph of random synthetic words."""
    rng = random.Random(seed)
    suffixes = [
        rng.choice(["", "", "", "", "", ",", "."]) for _ in range(num_words - 1)
    ] + ["."]
    words = ("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in suffixes)
    return " ".join(word + suffix for word, suffix in zip(words, suffixes))


def make_df(spark, rows, **columns: pa.DataType):
    """Create a DataFrame from tuples with the given column names and Arrow types."""
    schema = pa.schema(columns)
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents(spark, texts, ids=None):
    """Create a DataFrame of `doc_id` and `text`. IDs default to a sequence starting at 0."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def find_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
