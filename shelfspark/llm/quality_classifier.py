"""Quality classifier on word vectors made by random indexing.

Every word gets a random index vector with a few entries of 1 and -1; a word's
vector is the sum of the index vectors of its neighbours throughout the corpus.
A document's features are the mean and spread of its words' vectors. A small
network with two layers learns quality from labelled documents, and a
temperature fitted on documents kept apart turns its output into probabilities.

Words share a fixed number of rows by hash, so the model has the same size for
any corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of the word table, length of a vector, entries of an index vector that aren't 0,
#: and neighbours that count on either side.
ROWS, WIDTH, ENTRIES, REACH = 1 << 14, 64, 4, 2
#: Rows of the word table that travel together.
BLOCK = 256
#: What a document is judged by: see `pooled`.
FEATURES = 2 * WIDTH + 2

#: A word is a run of letters and digits, or one of marks.
WORD = re.compile(r"[^\W_]+|[^\w\s]+|_+")
SPACE = re.compile(r"\s")
SLICE = 1 << 20


class WordRows(dict):
    """The row of each word, by hash; remembers those met before."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1 << 20:
            self.clear()
        row = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % ROWS
        return row


def word_rows(text: str | None, known: WordRows) -> Iterator[np.ndarray]:
    """Rows of the words of a whole text, in order, a slice of it at a time."""
    start, text = 0, text or ""
    while start < len(text):
        gap = SPACE.search(text, start + SLICE)
        end = gap.end() if gap else len(text)
        words = WORD.findall(text, start, end)
        yield np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        start = end


def index_vectors(seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each row's index vector. A last row
    without entries stands between documents."""
    rng = np.random.default_rng(seed)
    places, signs = rng.integers(0, WIDTH, (ROWS + 1, ENTRIES)), rng.choice([-1, 1], (ROWS + 1, ENTRIES))
    signs[ROWS] = 0
    return places, signs


def _add_neighbours(places: np.ndarray, signs: np.ndarray):
    """Blocks of the word table summed over the texts of a task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (ROWS + 1) * WIDTH
        table, known = np.zeros(size, np.int64), WordRows()
        gap = np.full(REACH, ROWS)
        held, count = [gap], 0

        def flush() -> np.ndarray:
            words = np.concatenate(held)
            for k in range(1, REACH + 1):
                later, earlier = words[REACH:], words[REACH - k : len(words) - k]
                for word, other in ((later, earlier), (earlier, later)):
                    at = word[:, None] * WIDTH + places[other]
                    table[:] += np.bincount(at.ravel(), signs[other].ravel(), size).astype(np.int64)
            return words[-REACH:]

        for batch in batches:
            for text in batch.column("text").to_pylist():
                for rows in (*word_rows(text, known), gap):
                    held.append(rows)
                    count += len(rows)
                    if count > 1 << 19:
                        held, count = [flush()], 0
        flush()
        blocks = table[: ROWS * WIDTH].reshape(-1, BLOCK * WIDTH)
        some = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([blocks[i].tobytes() for i in some], pa.binary())], ["block", "sums"])

    return run


def _add_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist()):
            total[block] = total.get(block, 0) + np.frombuffer(sums, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["block", "sums"])


def word_vectors(texts: DataFrame, seed: int = 0) -> np.ndarray:
    """A unit vector for each row of the word table, from the neighbours of its
    words in all texts; zeros where it has none."""
    schema = "block long, sums binary"
    parts = texts.select("text").mapInArrow(_add_neighbours(*index_vectors(seed)), schema)
    table = np.zeros((ROWS // BLOCK, BLOCK * WIDTH))
    for r in parts.repartition("block").mapInArrow(_add_blocks, schema).collect():  # the table, once
        table[r.block] = np.frombuffer(r.sums, np.int64)
    table = table.reshape(ROWS, WIDTH)
    return (table / np.maximum(np.sqrt((table**2).sum(axis=1, keepdims=True)), 1e-300)).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray, known: WordRows) -> np.ndarray:
    """Mean and spread of the vectors of a text's words, the share of words that
    repeat the one before, and the logarithm of their number; zeros without words."""
    n, again, sums, squares = 0, 0, np.zeros(WIDTH), np.zeros(WIDTH)
    for rows in word_rows(text, known):
        used, times = np.unique(rows, return_counts=True)
        v = vectors[used].astype(float)
        n, sums, squares = n + len(rows), sums + times @ v, squares + times @ v**2
        again += int((rows[1:] == rows[:-1]).sum())
    mean = sums / max(n, 1)
    return np.concatenate([mean, np.sqrt(np.maximum(squares / max(n, 1) - mean**2, 0)), [again / max(n, 1), np.log1p(n)]])


# --------------------------------------------------------------------------- #
# The network
# --------------------------------------------------------------------------- #
class Network:
    """Two layers: tanh units, then one output, divided by the temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, decay: float = 1e-4, seed: int = 0):
        """Learns y (0 or 1) from x, with a fifth of the rows kept apart for the temperature."""
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.weights = [rng.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
        self.temperature = 1.0
        order = rng.permutation(len(x))
        apart, used = order[: len(x) // 5], order[len(x) // 5 :]
        x = (x - self.mean) / self.scale
        speed, size = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(epochs):
            rng.shuffle(used)
            for k in range(0, len(used), 128):
                some, step = used[k : k + 128], step + 1
                for i, g in enumerate(self._slopes(x[some], y[some])):
                    g = g + decay * self.weights[i]
                    speed[i], size[i] = 0.9 * speed[i] + 0.1 * g, 0.999 * size[i] + 0.001 * g**2
                    self.weights[i] -= 0.003 * speed[i] / (1 - 0.9**step) / (np.sqrt(size[i] / (1 - 0.999**step)) + 1e-8)
        if len(apart):
            # Of temperatures from 1/8 to 8, the one under which the labels kept apart are
            # likeliest. As one more row of each kind might be wrong, none counts as certain.
            tried = 2.0 ** np.linspace(-3, 3, 121)
            z, good = self._output(x[apart])[1], y[apart].sum()
            sure = np.where(y[apart] == 1, (good + 1) / (good + 2), 1 / (len(apart) - good + 2))
            self.temperature = float(min(tried, key=lambda t: (np.logaddexp(0, z / t) - sure * z / t).mean()))

    def _output(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.weights
        h = np.tanh(x @ a + b)
        return h, h @ c + d

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        h, z = self._output(x)
        error = (1 / (1 + np.exp(-z)) - y) / len(y)
        back = np.outer(error, self.weights[2]) * (1 - h**2)
        return [x.T @ back, back.sum(axis=0), h.T @ error, error.sum(keepdims=True)]

    def probability(self, x: np.ndarray) -> np.ndarray:
        z = self._output((x - self.mean) / self.scale)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _features(vectors):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordRows()
        for batch in batches:
            x = [pooled(t, vectors.value, known) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    return run


def _scores(vectors, network):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordRows()
        for batch in batches:
            x = np.array([pooled(t, vectors.value, known) for t in batch.column("text").to_pylist()]).reshape(-1, FEATURES)
            score = network.probability(x) if network else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(score)], ["doc_id", "held_out", "score"])

    return run


def quality_scores(
    docs: DataFrame, labels: DataFrame, folds: int = 4, held_fold: int = 2, least: float = 0.7, max_labels: int = 20_000, seed: int = 0
) -> DataFrame:
    """Per document (doc_id, text): doc_id, held_out, score (the probability that
    its quality is 1) and predicted (1 where that is at least `least`).

    Word vectors come from all texts; quality is learned from `labels` (doc_id,
    quality) of documents whose crc32(doc_id) mod `folds` isn't `held_fold`. Of those labels,
    the `max_labels` first in hash order are used. Where an id has several, the
    lowest counts; null ids and labels teach nothing. Null and empty texts are
    scored as texts without words. Repeated rows are scored alike. Without
    labels, every document scores 0.5.
    """
    sc = docs.sparkSession.sparkContext
    kind = docs.schema["doc_id"].dataType.simpleString()
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_fold, F.lit(False))
    texts = docs.select("doc_id", "text", held.alias("held_out"))
    vectors = sc.broadcast(word_vectors(texts, seed))

    some = labels.filter(~held & F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    known = texts.join(F.broadcast(some), "doc_id").select("doc_id", "quality", "text")
    rows = known.mapInArrow(_features(vectors), f"doc_id {kind}, quality double, x array<double>").toArrow().sort_by("doc_id")
    y = rows["quality"].to_numpy()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    network = Network(x, y, seed=seed) if len(y) else None
    scored = texts.mapInArrow(_scores(vectors, network), f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return quality_scores(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
