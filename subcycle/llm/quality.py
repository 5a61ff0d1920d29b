"""A quality classifier that learns word vectors from the corpus itself and a small network from labels."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")
ROWS, DIMENSIONS, BLOCK = 1 << 14, 32, 1 << 8
CONTEXT = 2
REPEATED, CAPITALS, NUMBER = 0, 1, 2
TOKENS_AT_ONCE = 1 << 16


class _Rows(dict):
    """The vector row of each token: words by a hash, capitals and numbers in rows of their own."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        if len(token) > 1 and token.isupper():
            row = CAPITALS
        elif token.isdigit():
            row = NUMBER
        else:
            row = 3 + xxhash.xxh32_intdigest(token.lower().encode("utf-8", "replace")) % (ROWS - 3)
        self[token] = row
        return row


def token_rows(text: str | None, rows: _Rows) -> np.ndarray:
    """The rows of a text's words, numbers and runs of punctuation; a token that repeats the last one counts as such."""
    found = TOKEN.findall(text or "")
    out = np.fromiter(map(rows.__getitem__, found), np.int32, len(found))
    out[1:][out[1:] == out[:-1]] = REPEATED
    return out


def index_vectors() -> np.ndarray:
    """A fixed sparse random vector for each row: four entries of 1 or -1."""
    rng = np.random.default_rng(7)
    out = np.zeros((ROWS, DIMENSIONS), np.float32)
    np.put_along_axis(out, rng.random((ROWS, DIMENSIONS)).argsort(1)[:, :4],
                      rng.choice(np.array([-1, 1], np.float32), (ROWS, 4)), 1)
    return out


def _add_contexts(sums: np.ndarray, tokens: np.ndarray, index: np.ndarray) -> None:
    """Add the index vectors of each token's neighbours to the token's row."""
    for at in range(0, len(tokens), TOKENS_AT_ONCE):
        part = tokens[at:at + TOKENS_AT_ONCE]
        around = np.zeros((len(part), DIMENSIONS), np.float32)
        for d in range(1, CONTEXT + 1):
            around[d:] += index[part[:-d]]
            around[:-d] += index[part[d:]]
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0])
        sums[part[order][starts]] += np.add.reduceat(around[order], starts)


def word_vectors(docs: DataFrame, text: str) -> np.ndarray:
    """One vector of length 1 for each row of the token table: the sum of the contexts in all documents.

    The table has a fixed size. Each task adds up its own and sends it on in blocks, which are summed in two
    steps, so the driver gets one table of 2 MB whatever the size of the corpus.
    """
    schema = "block int, part int, sums binary"

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, rows, index = np.zeros((ROWS, DIMENSIONS), np.float32), _Rows(), index_vectors()
        seen = 0
        for b in batches:
            texts = [token_rows(t, rows) for t in b["text"]]
            tokens = np.concatenate(texts) if texts else np.zeros(0, np.int32)
            seen += len(tokens)
            _add_contexts(sums, tokens, index)
        blocks = sums.reshape(-1, BLOCK, DIMENSIONS)
        yield pd.DataFrame([(i, seen % 16, b.tobytes()) for i, b in enumerate(blocks) if b.any()],
                           columns=["block", "part", "sums"])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        part = 0
        for b in batches:
            for block, part, data in zip(b["block"], b["part"], b["sums"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(data, np.float32)
        yield pd.DataFrame([(k, part, v.tobytes()) for k, v in sums.items()], columns=["block", "part", "sums"])

    summed = docs.select(F.col(text).alias("text")).mapInPandas(contexts, schema) \
        .repartition("block", "part").mapInPandas(add_up, schema).repartition("block").mapInPandas(add_up, schema)
    out = np.zeros((ROWS // BLOCK, BLOCK * DIMENSIONS), np.float32)
    for r in summed.collect():
        out[r["block"]] += np.frombuffer(r["sums"], np.float32)
    out = out.reshape(ROWS, DIMENSIONS)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pooled(text: str | None, vectors: np.ndarray, rows: _Rows) -> np.ndarray:
    """A document's vector: mean and spread of its tokens' vectors, and its length on a logarithmic scale."""
    tokens = token_rows(text, rows)
    out = np.zeros(2 * DIMENSIONS + 1, np.float32)
    if len(tokens):
        counts = np.bincount(tokens)
        own = np.flatnonzero(counts)
        share, found = counts[own] / len(tokens), vectors[own]
        out[:DIMENSIONS] = share @ found
        out[DIMENSIONS:-1] = np.sqrt(np.maximum(share @ found ** 2 - out[:DIMENSIONS] ** 2, 0))
        out[-1] = np.log1p(len(tokens))
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: tuple[np.ndarray, np.ndarray]
    output: tuple[np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        layer = np.tanh((x - self.centre) / self.scale @ self.hidden[0] + self.hidden[1])
        return (layer @ self.output[0] + self.output[1])[:, 0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))

    def score(self, text: str) -> Column:
        """The probability that a text is good, from 0 to 1; null texts are scored as empty ones."""
        model = self

        @F.pandas_udf("double")
        def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            rows = _Rows()
            for texts in batches:
                x = np.array([pooled(t, model.vectors, rows) for t in texts]).reshape(-1, 2 * DIMENSIONS + 1)
                yield pd.Series(model.probabilities(x).astype(float))

        return quality(F.col(text))


def train(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, units: int = 32, epochs: int = 60) -> QualityModel:
    """Fit the two layers on four fifths of the rows by Adam, and the temperature on the rest.

    Without rows, or with one label only, the model gives the share of label 1 (0.5 without rows) throughout.
    """
    rng = np.random.default_rng(11)
    size = x.shape[1]
    base = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 0.5
    weights = [rng.normal(0, size ** -0.5, (size, units)), np.zeros(units), np.zeros((units, 1)),
               np.array([np.log(base / (1 - base))])]
    centre = x.mean(0) if len(x) else np.zeros(size)
    scale = x.std(0) + 1e-6 if len(x) else np.ones(size)
    model = QualityModel(vectors, centre, scale, (weights[0], weights[1]), (weights[2], weights[3]))
    if len(np.unique(y)) < 2:
        return model
    test = np.arange(len(y)) % 5 == 4 if len(y) >= 50 else np.zeros(len(y), bool)
    inputs, wanted = (x[~test] - centre) / scale, y[~test]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, batch = 0, 128
    for _ in range(max(epochs, 2000 * batch // len(wanted))):
        order = rng.permutation(len(wanted))
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            layer = np.tanh(inputs[own] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-(layer @ weights[2] + weights[3]))) - wanted[own, None]) / len(own)
            back = error @ weights[2].T * (1 - layer ** 2)
            grads = [inputs[own].T @ back + 1e-4 * weights[0], back.sum(0), layer.T @ error + 1e-4 * weights[2],
                     error.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(np.unique(y[test])) == 2:
        z = model.logits(x[test])
        loss = lambda t: np.logaddexp(0, np.where(y[test] == 1, -z, z) / t).mean()
        model.temperature = float(min(np.geomspace(0.5, 10, 60), key=loss))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text: str, label: str,
                max_training_rows: int = 50_000) -> QualityModel:
    """Learn word vectors from all of `docs` and the network from `labels` (`id_col`, `label` 0 or 1).

    The network is trained on the driver with at most about `max_training_rows` labelled documents, picked by a
    hash of their ids; those few labels are broadcast. Rows with a null id or label teach nothing, nor do labels without a document.
    """
    vectors = word_vectors(docs, text)
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
    share = min(1.0, max_training_rows / max(1, known.count()))
    picked = F.pmod(F.xxhash64(F.col(id_col), F.lit(3)), F.lit(1 << 20)) < int(share * (1 << 20))

    @F.pandas_udf("binary")
    def pool(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = _Rows()
        for texts in batches:
            yield pd.Series([pooled(t, vectors, rows).tobytes() for t in texts], dtype=object)

    taught = F.broadcast(known.where(picked).select(id_col, F.col(label).alias("_label")))
    rows = (docs.select(id_col, text).join(taught, id_col).select(id_col, "_label", pool(F.col(text)).alias("_vector"))
            .orderBy(F.xxhash64(F.col(id_col), F.lit(5)), id_col).select("_vector", "_label").toPandas())
    x = np.frombuffer(b"".join(rows["_vector"]), np.float32).reshape(-1, 2 * DIMENSIONS + 1).astype(np.float64)
    return train(vectors, x, rows["_label"].to_numpy(np.float64))
