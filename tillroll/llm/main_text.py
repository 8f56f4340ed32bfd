"""Extract the main text of web pages with boosted trees over the nodes of the page."""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_batches
from tillroll.llm.boosting import BoostedTrees
from tillroll.llm.dom import Page
from tillroll.llm.sample_pages import sample_page


@lru_cache
def trained_model(pages: int = 800, seed: int = 7) -> BoostedTrees:
    """Trees fitted on ``pages`` made-up pages; a node's label is whether it holds main text."""
    rng, features, labels = random.Random(seed), [], []
    for _ in range(pages):
        html, _ = sample_page(rng)
        page = Page(html)
        main = np.concatenate(([0], np.cumsum([bool(text) and text[0] in "mM" for text in page.texts])))
        features.append(page.features())
        labels.append(main[page.ends] > main[:-1])
    return BoostedTrees().fit(np.concatenate(features), np.concatenate(labels).astype(float))


def main_nodes(page: Page, odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes that hold main text in which no such node lies in one that doesn't.

    From the leaves up, each node adds the log-odds of a choice of its own and of the best
    choices below it; it is taken if the sum is above zero. From the root down, what lies in
    a node that isn't taken is left out.
    """
    gain, parents = odds.tolist(), page.parents
    for node in range(len(gain) - 1, 0, -1):
        if gain[node] > 0:
            gain[parents[node]] += gain[node]
    taken = [gain[0] > 0]
    for node in range(1, len(gain)):
        taken.append(gain[node] > 0 and taken[parents[node]])
    return np.array(taken)


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``.

    The text is that of the article, without menus, headers, footers, sidebars, notices,
    adverts, forms and comments; one line for each block, with single spaces inside. It is
    empty for null or empty pages and for those without main text. Rows are independent, so
    repeated and null ids do no harm. ``model`` is by default trained on made-up pages.
    """
    model = model or trained_model()

    def run(batch: pa.RecordBatch) -> dict:
        texts = []
        documents = batch.column(2).to_pylist()
        for start in range(0, len(documents), 256):
            parsed = [Page((html or b"").decode("utf-8", "replace")) for html in documents[start : start + 256]]
            odds = model.predict(np.concatenate([page.features() for page in parsed]))
            for page, own in zip(parsed, np.split(odds, np.cumsum([len(page.texts) for page in parsed])[:-1])):
                texts.append("\n".join(page.texts[k] for k in np.flatnonzero(main_nodes(page, own)) if page.texts[k]))
        return {"page_id": batch.column(0), "url": batch.column(1), "text": texts}

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col("url"), F.col(html_col).cast("binary").alias("html"))
    return map_batches(rows, run, "page_id long, url string, text string")
