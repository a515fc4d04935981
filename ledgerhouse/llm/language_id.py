"""Language identification with a convolutional network over bytes.

The network reads windows of 256 bytes. Filters of several widths slide over the bytes, each filter keeps its largest
response in the window, and a softmax over these maxima gives the languages' probabilities. A filter of width w is w
tables of 256 weights, one for each byte it covers, so a convolution is w table lookups per byte. Training runs in numpy on a
bounded sample of labelled windows; prediction covers every window of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Windows predicted at a time.
BATCH = 2048


@dataclass
class ByteNetwork:
    """Weights of the network; labels are the languages in the order of the softmax."""

    labels: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    bias: np.ndarray
    out: np.ndarray  # (all filters + 1, languages), the last row being the bias

    def features(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, at least 0, and where it was."""
        best, where = [], []
        for tables in self.filters:
            width, count = len(tables), windows.shape[1] - len(tables) + 1
            response = tables[0][windows[:, :count]]
            for i in range(1, width):
                response += tables[i][windows[:, i:i + count]]
            if lengths.min() < windows.shape[1]:
                response[np.arange(count) > np.maximum(lengths - width, 0)[:, None]] = -np.inf
            at = response.argmax(1)
            where.append(at)
            best.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
        return np.maximum(np.concatenate(best, 1) + self.bias, 0), np.concatenate(where, 1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.out[:-1] + self.out[-1]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as windows of WINDOW bytes, zero-filled at a text's end: windows, lengths, and each one's text."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    data = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts))
    owner = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    sizes = np.array([len(t) for t in texts])
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), np.clip(sizes[owner] - nth * WINDOW, 0, WINDOW), owner


def train(texts: list[bytes], labels: list[str], epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Fit the network by gradient descent (Adam) on labelled pieces of text, each up to WINDOW bytes."""
    random = np.random.default_rng(seed)
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels])
    all_filters = FILTERS * len(WIDTHS)
    net = ByteNetwork(names, [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      np.zeros(all_filters, np.float32),
                      random.normal(0, 0.1, (all_filters + 1, len(names))).astype(np.float32))
    windows, lengths, _ = cut([t[:WINDOW] for t in texts])
    weights = [*net.filters, net.bias, net.out]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order, rate = random.permutation(len(windows)), 0.01 * (1 - epoch / epochs)
        for start in range(0, len(order), 64):
            rows = order[start:start + 64]
            x, step = windows[rows], step + 1
            features, where = net.features(x, lengths[rows])
            error = net.probabilities(features)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.out[:-1].T) * (features > 0)
            slopes = []
            for k, tables in enumerate(net.filters):
                columns = slice(k * FILTERS, (k + 1) * FILTERS)
                slope = np.zeros_like(tables)
                for i in range(len(tables)):
                    seen = np.take_along_axis(x, where[:, columns] + i, 1)
                    np.add.at(slope[i], (seen, np.arange(FILTERS)[None, :]), back[:, columns])
                slopes.append(slope)
            slopes += [back.sum(0), np.concatenate([features.T @ error, error.sum(0, keepdims=True)])]
            for w, m, v, g in zip(weights, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def training_sample(labelled: DataFrame, per_language: int, pieces: int = 4, seed: int = 11) -> tuple[list, list]:
    """Up to per_language documents of each language, picked by a hash, and pieces of each at places drawn from it.

    Pieces have 24 to WINDOW bytes, so that the network also learns to judge short texts.
    """
    labelled = labelled.where("text is not null and lang is not null and text rlike '\\\\p{L}'")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    rates = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    text, size = F.col("text").cast("binary"), F.octet_length("text")
    places = F.transform(F.sequence(F.lit(1), F.lit(pieces)), lambda i: F.substring(
        text, F.pmod(F.xxhash64("doc_id", i), F.greatest(size - WINDOW // 2, F.lit(1))).cast("int") + 1,
        (F.pmod(F.xxhash64(i, "doc_id"), F.lit(WINDOW - 23)) + 24).cast("int")))
    picked = labelled.where(draw < rates[F.col("lang")]).select("lang", places.alias("places")).collect()
    return [bytes(p) for r in picked for p in r["places"]], [r["lang"] for r in picked for _ in r["places"]]


def fit_languages(labelled: DataFrame, per_language: int = 1500) -> ByteNetwork | None:
    """A network fitted on at most about per_language documents of each language; None if there are no labels."""
    texts, labels = training_sample(labelled, per_language)
    return train(texts, labels) if texts else None


def predict_languages(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """The input's columns, lang_pred and score, judging every whole text by its bytes alone.

    The score is the language's probability, averaged over the text's windows by their length. Texts that are null or
    hold no letter, and all texts if nothing was learned, get lang_pred "und" and score 0. Columns of these two names
    in the input are replaced.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*columns)
    if net is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    model = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("label int, score double")
    def judge(texts):
        import pandas as pd

        net = model.value
        texts = [t or b"" for t in texts]
        total = np.zeros((len(texts), len(net.labels)))
        for group in _groups(texts):
            windows, lengths, owner = cut([texts[i] for i in group])
            for start in range(0, len(windows), BATCH):
                part = slice(start, start + BATCH)
                found = net.probabilities(net.features(windows[part], lengths[part])[0]) * lengths[part, None]
                np.add.at(total, np.asarray(group)[owner[part]], found)
        best = total.argmax(1)
        score = total.max(1) / np.maximum(total.sum(1), 1e-9)
        return pd.DataFrame({"label": best.astype(np.int32), "score": np.clip(score, 0.0, 1.0)})

    names = F.array(*(F.lit(x) for x in net.labels))
    has_letter = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    # The input's columns travel as one, so that none can clash with those added here.
    judged = docs.select(F.struct(*columns).alias("row"), has_letter.alias("letters"),
                         judge(F.col("text").cast("binary")).alias("judged"))
    return judged.select(
        "row.*", F.when(F.col("letters"), F.get(names, F.col("judged.label"))).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("judged.score")).otherwise(0.0).alias("score"))


def _groups(texts: list[bytes], most: int = 8_000_000):
    """Consecutive positions whose texts have about `most` bytes together, or are one longer text."""
    group, size = [], 0
    for i, text in enumerate(texts):
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(i)
        size += len(text)
    if group:
        yield group


def languages_held_out(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """doc_id, held_out, lang_pred, score; documents of the held-out fold aren't learned from.

    A document's fold is the CRC-32 of its id as text modulo folds; a null id counts as empty text.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    net = fit_languages(docs.where(fold != held_out))
    return predict_languages(docs, net).select("doc_id", (fold == held_out).alias("held_out"), "lang_pred", "score")
