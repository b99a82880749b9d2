"""Extract the main text of web pages, removing boilerplate with a minimum cut.

A linear classifier scores each text block with its log-odds of being content. The score becomes
the capacity of the block's source or sink edge. Smoothness edges connect consecutive blocks and
DOM siblings, so that a short line or a link gets the same label as the surrounding paragraphs.
"""

from collections.abc import Iterator
from itertools import compress
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.functions.draws import shuffle_key
from starsift.llm.batches import map_text_batches, text_or_empty
from starsift.llm.min_cut import find_min_cut
from starsift.llm.page_blocks import Block, Page
from starsift.llm.page_regions import PROSE_TAGS, Regions, is_boilerplate_notice
from starsift.matrices import to_list_array, to_matrix

MAX_TRAINING_BLOCKS = 100_000

_PARAGRAPH_CHARS = 400
_NEIGHBOUR_SMOOTHNESS_WEIGHT = 2.0
_SIBLING_SMOOTHNESS_WEIGHT = 1.5
_CAPACITY_SCALE = 100
_FIT_ITERATIONS = 500


class BlockFeatures(NamedTuple):
    """A block's features, each in [0, 1]. Also used to hold the classifier's feature weights."""

    bias: float
    in_densest_region: float
    in_content_markup: float
    in_boilerplate_markup: float
    in_furniture: float
    is_headline: float
    has_prose_tag: float
    length: float
    ends_sentence: float
    link_share: float
    reads_like_notice: float


# Hand-tuned log-odds for use without ground-truth text; `fit_weights` learns them from labelled
# pages. Only `in_boilerplate_markup` and `in_furniture` can determine a label on their own.
WEIGHTS = BlockFeatures(
    bias=-3.0,
    in_densest_region=4.5,
    in_content_markup=1.5,
    in_boilerplate_markup=-30.0,
    in_furniture=-8.0,
    is_headline=5.0,
    has_prose_tag=0.5,
    length=1.5,
    ends_sentence=0.5,
    link_share=-7.0,
    reads_like_notice=-3.0,
)


def _extract_block_features(page: Page) -> Iterator[BlockFeatures]:
    regions = Regions(page)
    for index, block in enumerate(page.blocks):
        zone = regions.zones[block.element]
        yield BlockFeatures(
            bias=1,
            in_densest_region=index in regions.main,
            in_content_markup=index in regions.main and zone == "content",
            in_boilerplate_markup=zone == "boilerplate",
            in_furniture=zone == "furniture",
            is_headline=index == regions.headline,
            has_prose_tag=block.element.tag in PROSE_TAGS,
            length=min(len(block.text) / _PARAGRAPH_CHARS, 1),
            ends_sentence=block.ends_sentence,
            link_share=block.link_share,
            reads_like_notice=is_boilerplate_notice(block),
        )


def _smoothness_costs(
    blocks: list[Block], features: list[BlockFeatures]
) -> Iterator[tuple[int, int, float]]:
    """Yield block pairs and their label mismatch costs, skipping boilerplate and furniture zones."""
    is_excluded = [row.in_boilerplate_markup or row.in_furniture for row in features]
    last_sibling = {}
    for index, block in enumerate(blocks):
        if is_excluded[index]:
            continue
        element = block.element
        if index and not is_excluded[index - 1]:
            proximity = (2 / max(block.steps, 2)) ** 2
            tag_similarity = 1 if blocks[index - 1].element.tag == element.tag else 0.5
            yield index - 1, index, _NEIGHBOUR_SMOOTHNESS_WEIGHT * proximity * tag_similarity
        sibling_key = element.family
        if last_sibling.get(sibling_key, index - 1) != index - 1:
            yield last_sibling[sibling_key], index, _SIBLING_SMOOTHNESS_WEIGHT
        last_sibling[sibling_key] = index


def extract_page_text(html: str, weights: BlockFeatures = WEIGHTS) -> str:
    """Return the text of a page's content blocks in document order, one block per line."""
    page = Page(html)
    features = list(_extract_block_features(page))
    is_content = find_min_cut(
        [round(_CAPACITY_SCALE * sum(map(mul, weights, row))) for row in features],
        (
            (left, right, round(_CAPACITY_SCALE * cost))
            for left, right, cost in _smoothness_costs(page.blocks, features)
        ),
    )
    return "\n".join(block.text for block in compress(page.blocks, is_content))


def fit_weights(
    pages: DataFrame, max_blocks: int = MAX_TRAINING_BLOCKS
) -> BlockFeatures:
    """Fit the block classifier on pages with both `html` and ground-truth main `text`.

    A block is labelled as content if it matches a line of `text`. Fits a logistic regression,
    regularised towards `WEIGHTS`, on a deterministic random sample of at most `max_blocks` blocks.
    Returns `WEIGHTS` if there are no blocks. Pages with null text are ignored.
    """

    def label_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, sample_keys = [], []
        for html, text, page_key in zip(*batch.to_pydict().values(), strict=True):
            page, content_lines = Page(html), set(text.split("\n"))
            labels = (block.text in content_lines for block in page.blocks)
            rows += [
                (*row, label)
                for row, label in zip(
                    _extract_block_features(page), labels, strict=True
                )
            ]
            sample_keys += [page_key ^ index for index in range(len(page.blocks))]
        examples = np.array(rows, np.float64).reshape(-1, len(WEIGHTS) + 1)
        return pa.record_batch(
            {
                "draw": pa.array(sample_keys, pa.int64()),
                "example": to_list_array(examples),
            }
        )

    labelled_pages = pages.filter("text IS NOT NULL").select(
        text_or_empty("html").alias("html"), "text", shuffle_key("html").alias("draw")
    )
    blocks = map_text_batches(
        labelled_pages, label_blocks, "draw long, example array<double>", "html"
    )
    sample = blocks.orderBy(shuffle_key("draw")).limit(max_blocks).toArrow()
    if not sample.num_rows:
        return WEIGHTS
    features, labels = np.hsplit(to_matrix(sample["example"]), [len(WEIGHTS)])
    # This upper bound on the Hessian ensures every step lowers the loss (Böhning and Lindsay, 1988).
    eigenvalues, eigenvectors = np.linalg.eigh(features.T @ features / 4)
    weights = np.array(WEIGHTS)
    for _ in range(_FIT_ITERATIONS):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels[:, 0]
        weights -= (
            (eigenvectors / (eigenvalues + 1))
            @ eigenvectors.T
            @ (errors @ features + weights - WEIGHTS)
        )
    return BlockFeatures(*weights.tolist())


def extract_main_text(pages: DataFrame, weights: BlockFeatures = WEIGHTS) -> DataFrame:
    """Return `page_id`, `url`, the main `text` of `html` and its `n_chars`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and `<br>` ends a
    block. Accepts HTML of any length, even if malformed. Null HTML or a page with no content yields
    an empty string. Null ids, null URLs and duplicate rows are preserved.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [extract_page_text(html, weights) for html in batch["html"].to_pylist()]
        return batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )

    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    extracted_df = map_text_batches(
        input_df, extract_batch, "page_id long, url string, text string", "html"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
