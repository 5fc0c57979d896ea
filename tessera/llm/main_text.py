"""Extract the main text of web pages with a linear-chain conditional random field over their blocks."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.page_blocks import Block, blocks_of
from tessera.llm.page_samples import labelled_pages


@dataclass
class Labeller:
    """How much each feature speaks for main text, and each label for the next one (0 other, 1 main)."""

    weights: dict[str, float]
    steps: np.ndarray

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The likeliest sequence of labels (Viterbi)."""
        (stay, enter), (leave, go_on) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for block in blocks:
            own = sum(self.weights.get(f, 0.0) for f in block.features)
            from_main = other + stay < main + leave, other + enter < main + go_on
            back.append(from_main)
            other, main = max(other + stay, main + leave), max(other + enter, main + go_on) + own
        label, out = main > other, []
        for from_main in reversed(back):
            out.append(label)
            label = from_main[label]
        return out[::-1]


def fit(pages: Iterable[str], rounds: int = 150, rate: float = 0.3, keep_small: float = 1e-5) -> Labeller:
    """Learn from pages whose elements carry ``data-main="yes"`` or ``"no"``, which holds for what is inside.

    All pages take part in every round: forward and backward sums over the chain of blocks give
    the gradient of the labels' likelihood, which Adam follows.  Without pages, no feature speaks
    for main text.
    """
    chains = [c for c in map(blocks_of, pages) if c]
    names = sorted({f for c in chains for b in c for f in b.features})
    number = {f: i for i, f in enumerate(names)}
    if not chains:
        return Labeller({}, np.zeros((2, 2)))
    longest, total = max(map(len, chains)), sum(map(len, chains))
    there = np.arange(longest) < np.array([len(c) for c in chains])[:, None]
    label = np.zeros(there.shape, int)
    label[there] = [b.main for c in chains for b in c]
    features = np.concatenate([[number[f] for f in sorted(b.features)] for c in chains for b in c])
    owner = np.repeat(np.arange(total), [len(b.features) for c in chains for b in c])
    pairs = there[:, 1:]
    seen = np.array([[(pairs & (label[:, :-1] == a) & (label[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])

    values = np.zeros(len(names) + 4)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for t in range(1, rounds + 1):
        steps = values[-4:].reshape(2, 2)
        own = np.zeros((*there.shape, 2))
        own[there, 1] = np.bincount(owner, values[features], total)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for i in range(1, longest):
            ahead[:, i] = np.logaddexp(ahead[:, i - 1, :1] + steps[0], ahead[:, i - 1, 1:] + steps[1]) + own[:, i]
        for i in range(longest - 2, -1, -1):
            after = own[:, i + 1] + behind[:, i + 1]
            behind[:, i] = np.where(there[:, i + 1, None], np.logaddexp(steps[:, 0] + after[:, :1], steps[:, 1] + after[:, 1:]), 0)
        log_all = np.logaddexp(*(ahead[:, 0] + behind[:, 0]).T)
        chance = np.exp(ahead + behind - log_all[:, None, None])[..., 1]
        both = ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - log_all[:, None, None, None]
        expected = np.exp(both[pairs]).sum(axis=0)
        error = (label - chance)[there]
        slope = np.concatenate([np.bincount(features, error[owner], len(names)), (seen - expected).ravel()]) / total - keep_small * values
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        values += rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    return Labeller(dict(zip(names, values.tolist(), strict=False)), values[-4:].reshape(2, 2))


def extract_main_text(pages: DataFrame, labeller: Labeller | None = None, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in column ``into``.

    That is the article with its title, without menus, headers, footers, sidebars, notices,
    adverts, forms and reader comments.  Character references are decoded, white space inside a
    block becomes one blank, and blocks are joined by an empty line.  Which blocks belong to the
    article, ``labeller`` decides; by default it learns from the labelled pages of
    ``page_samples``, whose number is fixed.

    A null or empty page has the empty text, as has one without an article.  Markup may be broken
    or cut off.  Every row is read by itself, repeated rows too.  A column named as ``into`` is
    replaced.  An empty table gives an empty table.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller or fit(labelled_pages()))

    def extract(batch: pa.Array) -> pa.Array:
        labeller, out = shared.value, []
        for page in batch:
            blocks = blocks_of(page.as_py() or "", labeller.weights)
            chosen = labeller.main_blocks(blocks)
            out.append("\n\n".join(b.text for b, main in zip(blocks, chosen, strict=True) if main))
        return pa.array(out, pa.string())

    return pages.withColumn(into, F.arrow_udf(extract, "string")(F.col(html)))
