"""Extract the main text of web pages by classifying text blocks with a decision tree.

Pages are processed independently, so extraction is a single scan without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.llm.decision_tree import Tree, fit_tree, predict
from onemark.llm.html_blocks import FEATURES, extract_text_blocks

MAX_TRAINING_BLOCKS = 100_000


def train_extractor(
    labelled_pages: DataFrame,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    max_depth: int = 8,
    min_gain: float = 5,
) -> Tree:
    """Train the block classifier on `html` and `main_blocks`, the texts of the blocks to keep.

    At most `max_blocks` blocks, sampled by hash, are collected to the driver. Pages with a null in
    either column are skipped. With no training blocks, the tree rejects every block.
    """
    pages = labelled_pages.select("html", "main_blocks").dropna()
    pages = pages.select(
        "main_blocks", extract_text_blocks("html").alias("blocks"), F.xxhash64("html")
    )
    blocks = pages.toDF("main", "blocks", "page").select(
        "main", "page", F.inline("blocks")
    )
    sample = blocks.orderBy(F.xxhash64("page", "text", *FEATURES)).limit(max_blocks)
    train_df = sample.select(
        *FEATURES, F.array_contains("main", F.col("text")).alias("label")
    )
    train_df = train_df.fillna(False).toArrow().to_pandas()
    return fit_tree(
        train_df[list(FEATURES)], train_df["label"].to_numpy(bool), max_depth, min_gain
    )


def extract_main_text(
    pages: DataFrame, tree: Tree, html_column: str = "html"
) -> DataFrame:
    """Add each page's main content as `text` and its length in code points as `n_chars`.

    Character references are decoded, whitespace is collapsed, and content blocks are joined with
    spaces in document order. Null or empty HTML, or a page with no content blocks, yields an empty
    string. Pages are never truncated, and malformed markup is parsed on a best-effort basis.
    Duplicate rows get identical results, and empty input stays empty. Other columns pass through
    unless they share a name with an output column.
    """
    content_blocks = F.filter("text", lambda block: predict(tree, block))
    blocks_df = pages.withColumn("text", extract_text_blocks(html_column))
    extracted_df = blocks_df.withColumn(
        "text", F.array_join(content_blocks["text"], " ")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
