"""Toxicity of whole texts, read window by window by a recurrent network.

Each word enters the network as evidence from the word itself and from the characters it is
made of: how much more often toxic than clean documents hold it, as far as their number
makes sure. The network reads windows of words in both directions, weighs them by
attention, and a document is as toxic as its most toxic window.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from oeelens.llm import recurrent
from oeelens.llm.tables import read_few_texts_at_once

WINDOW, STRIDE = 64, 48
HIDDEN = 8
GRAM = 4
# Training reads at most this many labelled documents of at most this many characters.
MAX_DOCUMENTS = 4000
MAX_CHARACTERS = 50_000
FOLDS = 4
STEPS, BATCH, RATE = 400, 128, 0.02
# Few enough that a step of the network stays in a core's cache.
WINDOWS_AT_ONCE = 512
MAX_KNOWN = 150_000

_WORD = re.compile(r"[^\W\d_]+")
_INPUTS = 3


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def grams_of(word: str) -> set[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return {marked[i : i + GRAM] for i in range(len(marked) - GRAM + 1)}


class Counts:
    """In how many clean (0) and toxic (1) documents each feature is found."""

    def __init__(self) -> None:
        self.documents, self.features = [0, 0], [Counter(), Counter()]

    def add(self, features: set[str], label: int) -> None:
        self.documents[label] += 1
        self.features[label].update(features)


def evidence(parts: list[Counts]) -> dict[str, float]:
    """Log odds of each feature between toxic and clean documents, less two standard errors."""
    clean, bad = (sum(part.documents[label] for part in parts) + 1 for label in (0, 1))
    out = {}
    for feature in set().union(*(part.features[1] for part in parts)):
        b, a = (sum(part.features[label][feature] for part in parts) + 0.5 for label in (0, 1))
        sure = math.log(a / bad * clean / b) - 2 * math.sqrt(1 / a + 1 / b)
        if a > 2 and sure > 0:
            out[feature] = sure
    return out


@dataclass
class ToxicityModel:
    words: dict[str, float]
    grams: dict[str, float]
    weights: recurrent.Weights = field(default_factory=dict)
    # The rows of inputs met so far, and the row of each word; most words have no evidence.
    rows: list[tuple[float, float, float]] = field(default_factory=lambda: [(0.0, 0.0, 0.0)])
    known: dict[str, int] = field(default_factory=dict)

    def row_of(self, word: str) -> int:
        shared = grams_of(word) & self.grams.keys()
        if not shared and word not in self.words:
            return 0
        of_grams = [self.grams[gram] for gram in sorted(shared)]
        self.rows.append((self.words.get(word, 0.0), max(of_grams, default=0.0), sum(of_grams) / (len(word) + 2)))
        return len(self.rows) - 1

    def read(self, words: list[str]) -> np.ndarray:
        """The network's inputs for a text, a row per word."""
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > MAX_KNOWN:
                self.known.clear()
                del self.rows[1:]
            for word in words:
                if word not in self.known:
                    self.known[word] = self.row_of(word)
            found = [self.known[word] for word in words]
        inputs, found = np.zeros((len(words), _INPUTS), np.float32), np.array(found, int)
        (telling,) = np.nonzero(found)
        if len(telling):
            inputs[telling] = [self.rows[row] for row in found[telling]]
        return inputs

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic, from all its overlapping windows."""
        out = np.zeros(len(texts))
        held, owners = [], []
        for number, text in enumerate(texts):
            held += windows(self.read(words_of(text)))
            owners += [number] * (len(held) - len(owners))
            if len(held) >= WINDOWS_AT_ONCE or number == len(texts) - 1:
                for start in range(0, len(held), WINDOWS_AT_ONCE):
                    part = slice(start, start + WINDOWS_AT_ONCE)
                    np.maximum.at(out, owners[part], recurrent.scores(*stacked(held[part]), self.weights))
                held, owners = [], []
        return out


def windows(rows: np.ndarray) -> list[np.ndarray]:
    """All windows over a text's words; together they cover every word, and an empty text has one."""
    last = max(len(rows) - WINDOW, 0)
    return [rows[start : start + WINDOW] for start in [*range(0, last, STRIDE), last]]


def stacked(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Windows as one array (steps, windows, inputs), and which steps hold a word."""
    x = np.zeros((WINDOW, len(held), _INPUTS), np.float32)
    there = np.zeros((WINDOW, len(held)), bool)
    for i, rows in enumerate(held):
        x[: len(rows), i] = rows
        there[: max(len(rows), 1), i] = True
    return x, there


def train(texts: list[str | None], labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit the network to labelled texts.

    The evidence that a document is read with in training comes from the other folds of the
    documents, so its own words can't vouch for its label. Of a toxic document the window with
    the most evidence is taken as toxic; of a clean one, that window and a random one as clean.
    """
    rng = np.random.default_rng(seed)
    folds = rng.permutation(len(texts)) % FOLDS
    words, grams = [Counts() for _ in range(FOLDS)], [Counts() for _ in range(FOLDS)]
    for text, label, part in zip(texts, labels, folds):
        own = set(words_of(text))
        words[part].add(own, label)
        grams[part].add(set().union(*map(grams_of, own)), label)
    held, wanted = [], []
    for part in range(FOLDS):
        others = [i for i in range(FOLDS) if i != part]
        from_others = ToxicityModel(evidence([words[i] for i in others]), evidence([grams[i] for i in others]))
        for i in np.nonzero(folds == part)[0]:
            all_windows = windows(from_others.read(words_of(texts[i])))
            strongest = max(all_windows, key=lambda rows: rows.max(initial=0))
            held.append(strongest.copy())  # a slice would keep its whole text's inputs
            wanted.append(labels[i])
            if not labels[i]:
                held.append(all_windows[rng.integers(len(all_windows))].copy())
                wanted.append(0)
    weights = recurrent.new_weights(_INPUTS, HIDDEN, seed)
    if held:
        x, there = stacked(held)
        y, descent = np.array(wanted, np.float32), recurrent.Adam(weights, RATE)
        for _ in range(STEPS):
            batch = rng.integers(0, len(y), BATCH)
            descent.step(recurrent.gradients(x[:, batch], there[:, batch], y[batch], weights)[1])
    return ToxicityModel(evidence(words), evidence(grams), weights)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    documents: int = MAX_DOCUMENTS,
) -> ToxicityModel:
    """A model of ``labels`` (ids with 0 or 1), fitted to a sample chosen by a hash of the id.

    The driver receives at most ``documents`` texts of at most ``MAX_CHARACTERS`` each. Rows
    without id or label are left out; an id with several labels counts as toxic if one says so.
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .groupBy(F.col(id_column).alias("labelled"))
        .agg(F.max(F.col(label_column).cast("int")).alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(documents)
    )
    rows = (
        docs.select(F.col(id_column).alias("of"), F.col(text_column).cast("string").alias("text"))
        .where(F.coalesce(F.length("text"), F.lit(0)) <= MAX_CHARACTERS)
        .join(F.broadcast(chosen), F.col("of") == F.col("labelled"))
        .orderBy("of", "text")
        .limit(documents)
        .select("text", "label")
        .collect()
    )
    return train([r["text"] for r in rows], np.array([r["label"] for r in rows], int))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a text is toxic; null and empty texts get one too."""

    read_few_texts_at_once()

    @pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(list(texts)), dtype="float64")

    return of(text)
