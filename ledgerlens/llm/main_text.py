"""The main text of web pages, found by a linear-chain conditional random field.

A page is a sequence of leaf blocks.  Each block has features of the elements
around it and of its text; whether the block before belongs to the article
counts too.  The field is trained on labelled pages, and the likeliest
sequence of labels is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.html_blocks import Block, blocks
from ledgerlens.llm.labelled_pages import MARK, labelled_pages

TRAINING_PAGES = 400
PASSES = 12


@lru_cache(maxsize=50_000)
def _around(elements: tuple) -> tuple[str, ...]:
    tags = {f"in {element.tag}" for element in elements}
    names = {f"named {name}" for element in elements for name in element.names}
    inner = f"inner {elements[-1].tag}" if elements else "inner"
    return (*sorted(tags), *sorted(names), inner)


def features(block: Block) -> list[str]:
    """What the field knows of a block."""
    text, size = block.text, len(block.text)
    return [*_around(block.around), "any", f"size {min(size, 1000).bit_length()}", f"links {4 * block.linked // size}",
            "sentence" if text[-1] in ".!?…:\"'”»" else "no sentence",
            *(["rights"] if text[0] == "©" or text[:9].lower() == "copyright" else [])]


class Field(NamedTuple):
    weights: dict[str, float]  # for a block of the article, against any other block
    steps: np.ndarray  # by the label before and the label after

    def scores(self, page: list[Block]) -> np.ndarray:
        return np.array([sum(self.weights.get(f, 0.0) for f in features(block)) for block in page])

    def decode(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        (stay_out, enter), (leave, stay_in) = self.steps.tolist()
        other, main = 0.0, 0.0
        origins: list[tuple[bool, bool]] = []
        for i, score in enumerate(self.scores(page).tolist()):
            if i:
                from_main = main + leave > other + stay_out, main + stay_in > other + enter
                origins.append(from_main)
                other, main = (max(main + leave, other + stay_out), max(main + stay_in, other + enter) + score)
            else:
                main = score
        labels = [main > other] if page else []
        for origin in reversed(origins):
            labels.append(origin[labels[-1]])
        return labels[::-1]


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each block to be main text, and expected number of each step between labels."""
    n = len(scores)
    own = np.column_stack([np.zeros(n), scores])
    ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = own[0]
    for i in range(1, n):
        ahead[i] = own[i] + np.logaddexp(ahead[i - 1, 0] + steps[0], ahead[i - 1, 1] + steps[1])
        back[n - 1 - i] = np.logaddexp(steps[:, 0] + own[n - i, 0] + back[n - i, 0],
                                       steps[:, 1] + own[n - i, 1] + back[n - i, 1])
    total = np.logaddexp(*ahead[-1])
    pairs = np.exp(ahead[:-1, :, None] + steps + (own + back)[1:, None, :] - total)
    return np.exp(ahead[:, 1] + back[:, 1] - total), pairs.sum(axis=0)


def fit(pages: list[list[Block]], labels: list[list[bool]], passes: int = PASSES, rate: float = 0.3) -> Field:
    """Fit the field by stochastic gradient steps on the likelihood, each scaled by the gradients so far."""
    weights: dict[str, float] = {}
    gathered: dict[str, float] = {}
    steps, gathered_steps = np.zeros((2, 2)), np.full((2, 2), 1e-6)
    known = [[features(block) for block in page] for page in pages]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(pages)):
            truth = np.array(labels[i], dtype=int)
            scores = np.array([sum(weights.get(f, 0.0) for f in block) for block in known[i]])
            chance, moves = _expected(scores, steps)
            change: dict[str, float] = {}
            for block, gap in zip(known[i], (truth - chance).tolist()):
                for f in block:
                    change[f] = change.get(f, 0.0) + gap
            for f, gap in change.items():
                gap -= 1e-3 * weights.get(f, 0.0)
                gathered[f] = gathered.get(f, 1e-6) + gap * gap
                weights[f] = weights.get(f, 0.0) + rate * gap / gathered[f] ** 0.5
            gap = -moves - 1e-3 * steps
            np.add.at(gap, (truth[:-1], truth[1:]), 1)
            gathered_steps += gap ** 2
            steps = steps + rate * gap / np.sqrt(gathered_steps)
    return Field(weights, steps)


@lru_cache(maxsize=1)
def trained_field() -> Field:
    """The field fitted to the labelled pages; takes a few seconds, once in a process."""
    marked = [page for page in map(blocks, labelled_pages(TRAINING_PAGES)) if page]
    labels = [[block.text.startswith(MARK) for block in page] for page in marked]
    return fit([[block._replace(text=block.text.lstrip(MARK)) for block in page] for page in marked], labels)


def main_text_of(page: str, field: Field) -> str:
    found = blocks(page)
    return "\n".join(block.text for block, main in zip(found, field.decode(found)) if main)


def main_text(page: Column, field: Field | None = None) -> Column:
    """Main text of an HTML column, one block on each line; empty if there is none.

    NULL and empty pages have no text.  Without a ``field`` the one trained on
    the library's labelled pages is used.
    """
    field = field or trained_field()

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text_of(page.as_py() or "", field) for page in pages], pa.string())

    return extract(page)
