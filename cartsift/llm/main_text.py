"""The main text of web pages: boosted trees judge every block element, and decoding makes the judgements agree.

An element's whole subtree is main text, or none of it is, or the element is mixed and its children differ. The most
likely assignment under that rule is found from the leaves up, so an element is never kept below a dropped one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.llm.boosting import BoostedTrees, fit
from cartsift.llm.html_examples import MARK, example_page
from cartsift.llm.html_tree import Page

EXAMPLES = 800
#: Log odds that a mixed element has to gain over a uniform one.
MIXED = 0.1


@lru_cache(maxsize=1)
def trained_model(examples: int = EXAMPLES) -> BoostedTrees:
    """Trees fitted on composed pages; an element is main text if most of its text is."""
    rows, labels, weights = [], [], []
    for seed in range(examples):
        page = Page(example_page(seed))
        main, whole = np.zeros(len(page.parent)), np.zeros(len(page.parent))
        marked = {block for _, block, text in page.pieces if MARK in text}
        for node, block, text in page.pieces:
            whole[node] += len(text.strip())
            main[node] += len(text.strip()) * (block in marked)
        for i in range(len(whole) - 1, 0, -1):
            whole[page.parent[i]] += whole[i]
            main[page.parent[i]] += main[i]
        own = np.flatnonzero(whole > 0)
        share = main[own] / whole[own]
        rows.append(page.features()[own])
        labels.append(share > 0.5)
        weights.append(np.abs(2 * share - 1))
    return fit(np.concatenate(rows), np.concatenate(labels).astype(float), np.concatenate(weights))


def decode(parent: list[int], has_text: list[int], log_odds: np.ndarray) -> list[bool]:
    """Whether each element's own text is kept, under the most likely assignment without contradictions.

    Log odds count for main text; dropping an element counts nothing.
    """
    n = len(parent)
    whole, best = log_odds.tolist(), [0.0] * n
    split = [max(0.0, own) if size else 0.0 for own, size in zip(whole, has_text)]
    for i in range(n - 1, -1, -1):
        best[i] = max(0.0, whole[i], split[i] - MIXED)
        if i:
            whole[parent[i]] += whole[i]
            split[parent[i]] += best[i]
    own, state, keep = log_odds.tolist(), [""] * n, [False] * n
    for i in range(n):
        above = state[parent[i]] if i else "mixed"
        if above != "mixed":
            state[i] = above
        else:
            state[i] = "main" if best[i] == whole[i] else "none" if best[i] == 0 else "mixed"
        keep[i] = state[i] == "main" or state[i] == "mixed" and own[i] > 0
    return keep


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    parsed = [Page(p) for p in pages]
    if not parsed:
        return []
    features = [p.features() for p in parsed]
    odds = np.split(model.log_odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
    out = []
    for page, own in zip(parsed, odds):
        keep, blocks = decode(page.parent, page.text_sizes, np.clip(own, -6, 6)), {}
        for node, block, text in page.pieces:
            if keep[node]:
                blocks.setdefault(block, []).append(text)
        out.append("\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values()))))
    return out


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All columns of ``pages`` and ``text_col``: the article without menus, headers, footers, sidebars, notices,
    adverts, forms and reader comments.

    White space in a block counts as one space, and blocks are joined by an empty line. A null or empty page gives an
    empty text. A column named like ``text_col`` is replaced.
    """
    model = trained_model()

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        parts = [main_texts([h or "" for h in html.iloc[a : a + 256]], model) for a in range(0, len(html), 256)]
        return pd.Series([t for p in parts for t in p], dtype=object)

    return pages.withColumn(text_col, text(F.col(html_col)))
