"""Column helpers that avoid name collisions and repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
)


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of `text`, used as the key for exact matching."""
    return unhex(sha2(text_or_empty(), 256))


def document_size() -> Column:
    """Return the UTF-8 byte length of `text`, plus one for the document separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even inside an array function."""
    return transform(array(value), lambda x: func(x))[0]


def passthrough_struct(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except `excluded_cols` into the `carried` struct to avoid name clashes."""
    escaped_names = (
        name.replace("`", "``") for name in df.drop(*excluded_cols).columns
    )
    return struct(*(col(f"`{name}`") for name in escaped_names)).alias("carried")


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as columns, replacing existing columns of the same name.

    The struct goes through a generator (`explode`) so that downstream filters do not recompute it.
    """
    fields = df.select(struct_col.alias("result")).select("result.*").columns
    nested_df = df.select(passthrough_struct(df, *fields), struct_col.alias("result"))
    return nested_df.select("carried", explode(array("result")).alias("result")).select(
        "carried.*", "result.*"
    )
