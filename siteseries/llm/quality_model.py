"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn on one feature after another, each seeing only that
feature's bins, and then on the pairs of features that explain most of what is left.
The sum of all trees of a feature is a lookup table over its bins, so a score is a few
table look-ups added up, and every feature's effect can be read from its table.

Learning uses a bounded sample of labelled documents on Spark's driver; features and scores are
computed for all documents in the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import documents
from .words import byte_slices, word_bounds, word_hashes

#: Labelled documents used for learning, at most.
SAMPLE_ROWS = 20_000
#: Score from which a document counts as good.
THRESHOLD = 0.3

#: Characters whose number per word is a feature.
COUNTED = {"exclamations": "!", "bars": "|", "marks": "#*$%&<>", "stops": ".,;:?", "digits": "0123456789",
           "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "brackets": "{}[]()=_~^\\/"}
FEATURES = (*COUNTED, "word_length", "repeated_next", "repeated_window", "distinct_words", "words", "lines")


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, from the whole text; NULL and blank texts give zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    tables = [np.isin(np.arange(256), np.frombuffer(chars.encode(), np.uint8)) for chars in COUNTED.values()]
    for first, end, data, offsets in byte_slices(texts):
        starts, ends, at = word_bounds(data, offsets)
        hashes, n = word_hashes(data, starts, ends), np.diff(at)
        per_word = 1 / np.maximum(n, 1)

        def each(flags: np.ndarray, places: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[places])

        text_of = np.repeat(np.arange(len(n)), n)
        columns = [each(table[data], offsets) * per_word for table in tables]
        columns.append(each(ends - starts, at) * per_word)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
        columns.append(each(same, at) * per_word)
        windows = hashes.copy()
        windows[:-1] += hashes[1:] * np.uint64(3)
        windows[:-2] += hashes[2:] * np.uint64(5)
        for values in (windows, hashes):  # distinct values of each text: sort by value within texts
            order = np.lexsort((values, text_of))
            fresh = np.ones(len(values), bool)
            fresh[1:] = (values[order][1:] != values[order][:-1]) | (text_of[1:] != text_of[:-1])
            columns.append(each(fresh, at) * per_word)
        columns[-2] = (n > 0) - columns[-2]
        columns += [np.log1p(n), each(data == 10, offsets) * per_word]
        out[first:end] = np.stack(columns, 1)
    return out


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values by bin of a regression tree over ordered bins."""
    total, mass = gradient.sum(), weight.sum() + 1.0
    if depth and len(gradient) > 1:
        left, left_mass = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1] + 1.0
        gain = left**2 / left_mass + (total - left) ** 2 / (mass - left_mass + 1.0)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > total**2 / mass + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), total / mass)


def _cross(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of the best split of a two-feature grid into four quadrants."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    sums = [[x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1],
             x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1]] for x in (g, w)]
    gain = sum(a**2 / (b + 1.0) for a, b in zip(*sums, strict=True))
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = [a[i, j] / (b[i, j] + 1.0) for a, b in zip(*sums, strict=True)]
    cells = np.empty_like(gradient)
    cells[:i + 1, :j + 1], cells[:i + 1, j + 1:], cells[i + 1:, :j + 1], cells[i + 1:, j + 1:] = values
    return float(gain[i, j]), cells


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` maps two feature numbers to a grid."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    base: float = 0.0
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, x[:, f], "right") for f, edges in enumerate(self.edges)]

    def margin(self, bins: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(bins[0]), self.base)
        for table, at in zip(self.tables, bins, strict=True):
            total += table[at]
        for (a, b), grid in self.pairs.items():
            total += grid[bins[a], bins[b]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.bins(x)), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, n_bins: int = 32, depth: int = 2,
        n_pairs: int = 5) -> AdditiveModel:
    """Boost the model on rows ``x`` with labels ``y`` (0 or 1).

    Without rows every score is 0.5; with one class only, scores are near that class.
    """
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    quantiles = np.linspace(0, 1, n_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(y) else np.zeros(0) for column in x.T]
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    bins = model.bins(x)
    margin = model.margin(bins)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, at in enumerate(bins):
            g, w = (np.bincount(at, v, len(model.tables[f])) for v in residuals())
            step = rate * _tree(g, w, depth)
            model.tables[f] += step
            margin += step[at]

    def grids(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        return tuple(np.bincount(bins[a] * shape[1] + bins[b], v, shape[0] * shape[1]).reshape(shape)
                     for v in residuals())

    ranked = sorted(combinations(range(len(bins)), 2), key=lambda p: -_cross(*grids(*p))[0])[:n_pairs]
    model.pairs = {(a, b): np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in ranked}
    for _ in range(rounds // 3):
        for (a, b), grid in model.pairs.items():
            step = rate * _cross(*grids(a, b))[1]
            grid += step
            margin += step[bins[a], bins[b]]
    return model


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out fifth.

    The sample is the lowest hashes of the ids, so reruns agree.  Labels that are NULL
    or belong to no document are passed over.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by sample_rows

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(
                    pa.list_(pa.float64()))], ["doc_id", "label", "x"])

    schema = f"doc_id {dict(labelled.dtypes)['doc_id']}, label double, x array<double>"
    # a repeated id may bring more rows than labels: the limit keeps what is collected bounded
    rows = labelled.mapInArrow(measure, schema).limit(2 * sample_rows).toPandas()
    rows = rows.assign(key=[tuple(v) for v in rows["x"]]).sort_values(["doc_id", "label", "key"])
    x = np.array(rows["key"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, rows["label"].to_numpy(float))


def score(docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) to every row; other columns stay."""
    names = [c for c in docs.columns if c not in ("score", "predicted")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(features(batch["text"])) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*names, "score", "predicted"])

    kept = docs.select(*names)
    fields = ", ".join(f"`{c}` {kind}" for c, kind in kept.dtypes)
    return kept.mapInArrow(judge, f"{fields}, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from ``labels.quality``."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = learn(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return score(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
