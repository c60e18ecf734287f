"""Extract the main text of web pages by classifying each block from `html_blocks` with a decision tree.

The tree is trained on a small table of labelled blocks, by default those in ``labelled_pages.html``.
Extraction maps over whole pages and needs no shuffle.
"""

from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from firmatlas.llm.decision_tree import DecisionTree
from firmatlas.llm.html_blocks import BlockFeatures, extract_text_blocks
from firmatlas.llm.tasks import map_text_chunks

MAX_DEPTH = 8
MAX_EXAMPLES = 100_000
MAIN_TEXT_MARKER = "¶"


def load_labelled_pages() -> list[str]:
    """Load the bundled training pages, in which each main-text block starts with `MAIN_TEXT_MARKER`."""
    return (
        resources.files(__package__)
        .joinpath("labelled_pages.html")
        .read_text("utf-8")
        .split("<!DOCTYPE html>")[1:]
    )


def build_labelled_blocks(spark: SparkSession, labelled_pages: list[str]) -> DataFrame:
    """Build the training table from hand-labelled pages: each block's `BlockFeatures` and ``is_main`` label."""
    rows = [
        features._asdict() | {"is_main": text.startswith(MAIN_TEXT_MARKER)}
        for page in labelled_pages
        for text, features in extract_text_blocks(page)
    ]
    schema = pa.schema(
        dict.fromkeys(BlockFeatures._fields, pa.float64()) | {"is_main": pa.bool_()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def fit_block_tree(
    blocks: DataFrame, max_depth: int = MAX_DEPTH, max_examples: int = MAX_EXAMPLES
) -> DecisionTree:
    """Fit a tree on up to ``max_examples`` hash-sampled rows with the schema of `build_labelled_blocks`.

    Rows containing nulls are ignored. With no training rows, the tree keeps every block.
    """
    non_null_blocks = blocks.select(*BlockFeatures._fields, "is_main").dropna()
    examples = (
        non_null_blocks.orderBy(xxhash64(*non_null_blocks.columns))
        .limit(max_examples)
        .collect()
    )
    training_data = np.array(examples, float).reshape(-1, len(non_null_blocks.columns))
    return DecisionTree.fit(training_data[:, :-1], training_data[:, -1] > 0, max_depth)


def extract_page_text(page: str, tree: DecisionTree) -> str:
    """Return the blocks classified as main text, in page order and separated by blank lines."""
    return "\n\n".join(
        text for text, features in extract_text_blocks(page) if tree.decide(features)
    )


def extract_main_text(pages: DataFrame, tree: DecisionTree) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of the full ``html`` for each row, including duplicates.

    The text is empty if the page is null, empty or has no main text. Null IDs and URLs pass
    through, and other columns are ignored.
    """

    def extract(chunk: list[bytes]) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page.decode("utf-8-sig", "replace"), tree)
                for page in chunk
            ],
            pa.string(),
        )

    return pages.select(
        "page_id", "url", map_text_chunks(extract, "string", "html").alias("text")
    )
