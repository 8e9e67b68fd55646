"""Extract the main text of web pages by classifying their text blocks with a decision tree.

The features include the word count and link density of each block and its two neighbours
(Kohlschütter, Fankhauser and Nejdl, 2010), and the page region indicated by the markup, if any.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from stintworks.errors import RequestError
from stintworks.llm.columns import text_or_empty
from stintworks.llm.decision_tree import Tree, predict_row, fit_tree
from stintworks.llm.html_blocks import Block, extract_text_blocks

BLOCK_SEPARATOR = "\n\n"

# Page regions, ordered from least to most likely to contain the main text.
_FURNITURE, _OUTSIDE_CONTENT, _UNMARKED_PAGE, _CONTENT = range(4)
# Used to estimate word counts for languages written without spaces.
_CHARACTERS_PER_WORD = 12


class BlockFeatures(NamedTuple):
    """Classifier features for one block. Missing neighbours are treated as empty blocks."""

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    page_links: int
    links: int
    is_heading: bool
    region: int


def extract_block_features(blocks: list[Block]) -> list[BlockFeatures]:
    """Compute the features of each block in a page."""
    has_content_markup = any(
        block.marked_content and not block.marked_furniture for block in blocks
    )
    default_region = _OUTSIDE_CONTENT if has_content_markup else _UNMARKED_PAGE

    def get_region(block: Block) -> int:
        if block.marked_furniture:
            return _FURNITURE
        return _CONTENT if block.marked_content else default_region

    def count_words(text: str) -> int:
        return max(text.count(" ") + 1, len(text) // _CHARACTERS_PER_WORD)

    stats = [
        (0, 0.0),
        *((count_words(block.text), block.link_density) for block in blocks),
        (0, 0.0),
    ]
    page_links = sum(block.links for block in blocks)
    return [
        BlockFeatures(
            *current,
            *previous,
            *following,
            page_links,
            block.links,
            block.is_heading,
            get_region(block)
        )
        for block, previous, current, following in zip(
            blocks, stats, stats[1:], stats[2:]
        )
    ]


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = 1000,
    max_depth: int = 12,
    min_leaf: int = 5,
) -> Tree:
    """Train a block classifier from `html` and `main_text` (blocks separated by blank lines).

    Samples at most `max_pages` pages by hash. Rows with null `html` are skipped, and a null
    `main_text` means the page has no main text.
    """
    pages = labelled_df.select(
        "html", text_or_empty("main_text").alias("main_text")
    ).dropna()
    features, labels = [], []
    for page, main_text in pages.orderBy(xxhash64("html", "main_text")).take(max_pages):
        blocks, content_texts = extract_text_blocks(page), set(
            main_text.split(BLOCK_SEPARATOR)
        )
        features += extract_block_features(blocks)
        labels += [block.text in content_texts for block in blocks]
    if not labels:
        raise RequestError("There is no labelled block to learn from")
    return fit_tree(np.array(features, float), np.array(labels), max_depth, min_leaf)


def extract_page_text(page: str, tree: Tree) -> str:
    """Concatenate the blocks classified as main text, in page order."""
    blocks = extract_text_blocks(page)
    featurised = zip(blocks, extract_block_features(blocks))
    return BLOCK_SEPARATOR.join(
        block.text for block, features in featurised if predict_row(tree, features)
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add or replace `text` with the main text extracted from each row's full `html`.

    Null, empty and boilerplate-only pages give an empty string. Each page, including duplicates,
    is processed independently in linear time. No shuffle is needed.
    """

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), tree) for page in html], pa.string()
        )

    return pages.withColumn("text", main_text(text_or_empty("html")))
