"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is main text or not. Its tag, names, place, length
and links speak for one or the other, and potentials between parent and child let neighbours in
the tree agree. Sum-product message passing, up from the leaves and down from the root, gives
each block's exact marginal. The weights are learned from labelled pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.labelled_pages import labelled_pages
from cellarflow.llm.page_tree import FEATURES, Page, block_features, read_page


@dataclass(frozen=True)
class TreeModel:
    """Feature weights in log odds, and potentials ``pair[parent][child]`` for not main and main."""

    weights: list[float]
    pair: list[list[float]]


def content_marginals(parents: Sequence[int], odds: Sequence[float], pair: Sequence[Sequence[float]]) -> list[float]:
    """Each block's probability of being main text, given the whole page.

    ``odds`` are the log odds of each block by itself. Parents come before their children;
    the first block is the root.
    """
    (p00, p01), (p10, p11) = pair
    odds, up, exp, log = list(odds), [0.0] * len(odds), math.exp, math.log
    for i in range(len(odds) - 1, 0, -1):
        own = exp(max(-30.0, min(30.0, odds[i])))
        up[i] = log((p10 + p11 * own) / (p00 + p01 * own))
        odds[parents[i]] += up[i]
    for i in range(1, len(odds)):
        rest = exp(max(-30.0, min(30.0, odds[parents[i]] - up[i])))
        odds[i] += log((p01 + p11 * rest) / (p00 + p10 * rest))
    return [1 / (1 + exp(-max(-30.0, min(30.0, o)))) for o in odds]


def fit_tree_model(pages: Sequence[str], rounds: int = 12, rate: float = 0.05) -> TreeModel:
    """Fit the potentials by counts and the weights by the likelihood of the pages' labels.

    The likelihood's slope for a weight is its feature times the difference of label and
    marginal, summed over a page's blocks, so every step passes messages over one page.
    """
    read = [read_page(html).blocks for html in pages]
    counts = [[1.0, 1.0], [1.0, 1.0]]
    examples = []
    for blocks in read:
        labels = [b.label or 0 for b in blocks]
        for b, label in zip(blocks[1:], labels[1:]):
            counts[labels[b.parent]][label] += 1
        examples.append(([b.parent for b in blocks], [block_features(b, blocks[0].all_length) for b in blocks], labels))
    pair = [[c / sum(row) for c in row] for row in counts]
    weights = [0.0] * len(FEATURES)
    for done in range(rounds):
        step = rate / (1 + done / 3)
        for parents, features, labels in examples:
            odds = [sum(weights[i] * v for i, v in found) for found in features]
            for found, label, likely in zip(features, labels, content_marginals(parents, odds, pair)):
                if abs(label - likely) > 1e-3:
                    for i, v in found:
                        weights[i] += step * v * (label - likely)
    return TreeModel(weights, pair)


def block_chances(page: Page, model: TreeModel) -> list[float]:
    """Each block's probability of being main text."""
    blocks, weights = page.blocks, model.weights
    odds = [sum([weights[i] * v for i, v in block_features(b, blocks[0].all_length)]) for b in blocks]
    return content_marginals([b.parent for b in blocks], odds, model.pair)


def main_text(page: Page, model: TreeModel) -> str:
    """The text of blocks that are likelier main text than not, in page order, one space between blocks."""
    likely = block_chances(page, model)
    return " ".join([text for block, text in page.runs if likely[block] > 0.5])


@lru_cache(maxsize=1)
def default_model() -> TreeModel:
    return fit_tree_model(labelled_pages())


def extract_pages(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """Add ``text``, the main text of each row's ``html``; a column of that name is replaced.

    Character references are decoded and white space within a block becomes one space. A
    NULL or empty page, and one without main text, gives an empty text. Broken markup is read
    as browsers do for the common cases: open paragraphs and list items end at the next one.
    """
    model = model or default_model()

    def extract(pages_html: pd.Series) -> pd.Series:
        return pd.Series([main_text(read_page(html), model) if html else "" for html in pages_html], dtype=object)

    return pages.withColumn("text", F.pandas_udf(extract, "string")(F.col("html")))
