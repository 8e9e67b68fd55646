"""Build packed training data from raw documents: clean, deduplicate, redact, mix and pack.

Each stage has the signature `stage(spark, docs, sf_dir)` and consumes the full output of the
previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct

from stintworks.llm.mixing import mix_sources, tempered_weights
from stintworks.llm.packing import split_examples, pack_pieces
from stintworks.llm.pii import redact_personal_data
from stintworks.llm.quality import clean_documents
from stintworks.llm.queries import MIXING_EXPONENT, read_table, load_word_vocabulary
from stintworks.llm.simhash import drop_near_duplicates
from stintworks.llm.tokens import tokenize_documents
from stintworks.sources.workspace import save_table


def clean_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return _update_char_count(clean_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 4."""
    return drop_near_duplicates(docs)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII, including obfuscated forms, with placeholders."""
    return _update_char_count(redact_personal_data(docs))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with temperature-scaled source weights.

    Upsampled documents keep their original `doc_id`.
    """
    nested_df = docs.select("doc_id", "source", "text", struct("*").alias("document"))
    return mix_sources(nested_df, tempered_weights(MIXING_EXPONENT)).select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the sampled documents, split them into chunks and pack those into sequences.

    Returns one row per chunk with its token IDs, their checksum and its position in a sequence.
    """
    packed_df = pack_pieces(
        split_examples(tokenize_documents(docs, load_word_vocabulary()))
    )
    checksummed_df = packed_df.withColumn("ids_crc32", crc32("ids"))
    return checksummed_df.withColumnRenamed("example_tokens", "doc_tokens")


STAGES = [
    ("quality_rules", clean_text),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact_pii),
    ("mixing", resample_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage's output is written as Parquet and read back. It goes to `<destination>/<stage>`, or
    by default to a temporary directory that is removed when the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), name, destination)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
