"""Jobs that run each operator on a full table with production settings, as `job(spark, folder)`.

Most jobs output digests instead of texts and token ids, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from stintworks.errors import RequestError
from stintworks.llm.columns import document_size, text_or_empty
from stintworks.llm.embeddings import find_near_duplicate_vectors
from stintworks.llm.language import identify_languages, train_language_model
from stintworks.llm.main_text import extract_main_text, train_extractor
from stintworks.llm.mixing import mix_sources, tempered_weights
from stintworks.llm.packing import split_examples, pack_pieces
from stintworks.llm.passages import remove_repeated_passages
from stintworks.llm.pii import PII_TYPES, find_personal_data
from stintworks.llm.quality import assess_documents
from stintworks.llm.sharding import assign_shards, shard_for_key
from stintworks.llm.simhash import find_near_duplicate_groups
from stintworks.llm.starter_pages import generate_synthetic_pages
from stintworks.llm.tokens import Vocabulary, tokenize_documents
from stintworks.sources.files import HadoopFiles

SMALL_FILE_BYTES = 128 * 2**20
SHARDS = 8
# Weight sources by the square root of their size to upsample small ones and downsample large ones.
MIXING_EXPONENT = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the corpus table `<folder>/<name>.parquet`.

    A single small file would be processed by one task, so it is repartitioned across all cores.
    """
    path = f"{folder}/{name}.parquet"
    fs = HadoopFiles(spark)
    df = spark.read.parquet(path)
    if fs.is_folder(path) or fs.size(path) > SMALL_FILE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df[0])


def load_word_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the production vocabulary from the given folder, falling back to TOKENIZER_DIR."""
    folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RequestError(
            "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return Vocabulary(
        os.path.join(folder, "word_bpe_49k.json"), end_id=2, word_by_word=True
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each chunk's position."""
    examples = tokenize_documents(
        read_table(spark, folder, "documents"), load_word_vocabulary()
    )
    digests_df = (
        split_examples(examples).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return pack_pieces(digests_df).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after scaling to nine."""
    digests_df = read_table(spark, folder, "documents").select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded_df = assign_shards(digests_df.withColumn("law", lit("key")), SHARDS)
    return sharded_df.withColumn("grown_shard", shard_for_key("doc_id", SHARDS + 1))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, resampling documents to match temperature-scaled source weights."""
    return mix_sources(
        read_table(spark, folder, "documents"), tempered_weights(MIXING_EXPONENT)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(documents.where("NOT held_out"))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    ).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its group at Hamming distance 4."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and line statistics and whether it passes the quality filter."""
    texts_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return assess_documents(texts_df).drop("text", "clean_text")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Match vectors within each label at cosine similarity 0.93 and flag group representatives."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using a decision tree trained on synthetic pages."""
    tree = train_extractor(generate_synthetic_pages(spark))
    extracted_df = extract_main_text(read_table(spark, folder, "pages"), tree)
    return extracted_df.selectExpr(
        "page_id", "url", "text", "BIGINT(length(text)) AS n_chars"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document and report removals per document."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_length=50
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""
    pii_df = find_personal_data(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return size(
            F.filter(unobfuscated_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return pii_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
