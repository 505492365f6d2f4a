"""Document likelihood under a subword lattice.

An existing subword vocabulary spans a lattice over every word: each way to cut
the word into pieces is a path, and the word's probability is the sum over all
paths, found by a forward recursion in log space. The vocabulary's own ranks set
the pieces' prior weights, and the pieces of the training text refine them. A
word seen in training also has an arc of its own across the whole lattice,
weighted by its count; how often training brings new words decides how much
is left to the pieces (Witten-Bell). Both parts are proper distributions, so
scores of documents compare across lengths and languages.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfspark.llm.words import folded_words
from shelfspark.session import stage

SPACE = "▁"
#: The most frequent words, whose scores every task gets; others are joined.
#: Longer words are always joined, which bounds what is sent.
FREQUENT, LONGEST = 1 << 18, 64
#: Distinct words a task counts before it passes them on.
HELD = 1_000_000


class Lattice:
    """Log probabilities of pieces, and of words over all their segmentations."""

    def __init__(self, pieces: list[str], counts: np.ndarray):
        """`counts`: how often each piece stands in training text. Its place in the
        vocabulary adds a hundredth of all counts, the first pieces the most."""
        prior = 1.0 / (np.arange(len(pieces)) + 3.0)
        weight = counts + prior / prior.sum() * max(counts.sum() / 100, 1.0)
        logs = np.log(weight / weight.sum()).tolist()
        self.bytes = [math.log(1e-12)] * 256
        #: Every start of a piece, with the piece's log probability where it is one.
        self.arcs: dict[str, float | None] = {}
        for piece, p in zip(pieces, logs):
            if len(piece) == 6 and piece.startswith("<0x"):
                self.bytes[int(piece[3:5], 16)] = p
            elif not piece.startswith("<") or len(piece) == 1:
                for k in range(1, len(piece)):
                    self.arcs.setdefault(piece[:k], None)
                self.arcs[piece] = p

    def log_probability(self, word: str) -> float:
        """Natural log of the summed probability of all segmentations. A character
        that no piece covers is spelled in bytes."""
        text = SPACE + word
        incoming: list[list[float]] = [[] for _ in range(len(text) + 1)]
        incoming[0].append(0.0)
        arcs, exp = self.arcs, math.exp
        total = 0.0
        for i, paths in enumerate(incoming):
            if len(paths) == 1:
                total = paths[0]
            else:
                top = max(paths)
                total = top + math.log(sum([exp(x - top) for x in paths]))
            incoming[i] = paths = []
            if i == len(text):
                break
            if text[i] not in arcs or arcs[text[i]] is None:
                spelled = sum(self.bytes[b] for b in text[i].encode("utf-8", "surrogatepass"))
                incoming[i + 1].append(total + spelled)
            for j in range(i + 1, len(text) + 1):
                p = arcs.get(text[i:j], 0)
                if p == 0:
                    break
                if p is not None:
                    incoming[j].append(total + p)
        return total


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n): words with their training count, 0 for those only held-out texts have; null counts documents."""
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text, held in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist()):
            words = folded_words(text)
            if held:
                for w in words:
                    counts.setdefault(w, 0)
            else:
                counts.update(words)
                counts[None] += 1
        if len(counts) > HELD:
            yield rows()
    if counts:
        yield rows()


def _count_pieces(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = SentencePieceProcessor(model_proto=model.value)
        total = np.zeros(cutter.get_piece_size(), np.int64)
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()]
            pieces = cutter.encode(words, num_threads=1)
            flat = np.fromiter((p for ids in pieces for p in ids), np.int64)
            total += np.bincount(flat, minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "n"])

    return run


def _score_words(lattice, tokens: int, kinds: int):
    """Adds log10 of each word's base and model probability."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            logs = np.array([lattice.value.log_probability(w.decode("utf-8", "surrogatepass")) for w in batch.column("word").to_pylist()])
            share = math.log(max(kinds, 1) / max(tokens + kinds, 1))
            seen = np.log(np.maximum(n, 1e-300) / max(tokens + kinds, 1))
            score = np.logaddexp(seen, share + logs) / math.log(10)
            base = np.log10((n + 1) / (tokens + kinds + 1))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(base), pa.array(score)], ["word", "n", "base", "score"])

    return run


_PARTS = "doc_id long, held_out boolean, key long, copies long, word binary, times long, known long, base double, score double"


def _score_documents(frequent, end: tuple[int, float, float]):
    """A row per document for its end and frequent words, and one for each other word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_, n, base, score = frequent.value
        place = {w: i for i, w in enumerate(words_)}
        for batch in batches:
            heads, rest = [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                words = folded_words(text)
                at = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
                hit = at[at >= 0]
                heads.append((len(hit) + 1, int((n[hit] > 0).sum()) + (end[0] > 0), float(base[hit].sum()) + end[1], float(score[hit].sum()) + end[2]))
                if len(hit) < len(words):
                    rest.append((k, Counter([words[i] for i in np.flatnonzero(at < 0)])))
            rows = np.concatenate([np.arange(len(heads)), np.repeat([k for k, _ in rest], [len(c) for _, c in rest]).astype(np.int64)])
            more = len(rows) - len(heads)
            word = pa.array([None] * len(heads) + [w for _, c in rest for w in c], pa.binary())
            times = pa.array([h[0] for h in heads] + [x for _, c in rest for x in c.values()], pa.int64())
            head = [pa.array([h[i] for h in heads] + [0] * more, t) for i, t in ((1, pa.int64()), (2, pa.float64()), (3, pa.float64()))]
            own = [batch.column(c).take(pa.array(rows)) for c in ("doc_id", "held_out", "key")]
            copies = pa.array((np.arange(len(rows)) < len(heads)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*own, copies, word, times, *head], ["doc_id", "held_out", "key", "copies", "word", "times", "known", "base", "score"])

    return run


def lattice_scores(docs: DataFrame, vocabulary: str, folds: int = 7, held_fold: int = 2) -> DataFrame:
    """Per document (doc_id, text): doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score and score, both log10 probabilities.

    Learns from the documents whose crc32(doc_id) mod `folds` isn't `held_fold`;
    a null doc_id is learned from. Tokens are the words, A-Z in lower case, and
    one end; a null or empty text is the end alone. base_score is an add-one
    word model. Repeated rows are scored alike. Where there is nothing to learn
    from, words are scored by the vocabulary's prior. `vocabulary`: path of a
    SentencePiece model, which the driver reads and sends to the tasks.
    """
    sc = docs.sparkSession.sparkContext
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_fold, F.lit(False))
    texts = docs.select("doc_id", "text", held.alias("held_out"))
    counts = stage(texts.select("text", "held_out").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    sums = counts.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("kinds"), F.sum(F.when(F.col("word").isNull(), F.col("n"))).alias("ends")).first()
    tokens, kinds, ends = (x or 0 for x in sums)
    words = counts.filter("word is not null")

    with open(vocabulary, "rb") as f:
        model = f.read()
    cutter = SentencePieceProcessor(model_proto=model)
    pieces = [cutter.id_to_piece(i) for i in range(cutter.get_piece_size())]
    used = words.filter("n > 0").mapInArrow(_count_pieces(sc.broadcast(model)), "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    uses = np.zeros(len(pieces))
    for row in used.collect():  # at most the vocabulary
        uses[row.piece] = row.n
    lattice = sc.broadcast(Lattice(pieces, uses))
    scored = stage(words.mapInArrow(_score_words(lattice, tokens, kinds), "word binary, n long, base double, score double"), "word-scores")

    top = scored.filter(F.length("word") <= LONGEST).orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = sc.broadcast((top["word"].to_pylist(), *(top[c].to_numpy() for c in ("n", "base", "score"))))
    end = (ends, math.log10((ends + 1) / (tokens + kinds + 1)), math.log10(max(ends, 0.5) / max(tokens + kinds, 1)))
    parts = texts.withColumn("key", F.xxhash64("text")).mapInArrow(_score_documents(frequent, end), _PARTS)
    s = scored.select(F.col("word").alias("w"), F.col("n").alias("c"), F.col("base").alias("b"), F.col("score").alias("s"))
    parts = parts.join(s, F.col("word") == F.col("w"), "left")
    rare = F.col("word").isNotNull()
    parts = parts.groupBy("doc_id", "held_out", "key").agg(
        F.sum("copies").alias("copies"), F.sum("times").alias("n_tokens"),
        F.sum(F.when(rare, F.when(F.col("c") > 0, F.col("times")).otherwise(0)).otherwise(F.col("known"))).alias("n_known"),
        F.sum(F.when(rare, F.col("times") * F.col("b")).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.when(rare, F.col("times") * F.col("s")).otherwise(F.col("score"))).alias("score"),
    )
    # Rows that agree in id and text were summed up together.
    n = F.col("copies")
    return parts.withColumn("copy", F.explode(F.sequence(F.lit(1), n))).select(
        "doc_id", "held_out", (F.col("n_tokens") / n).cast("long").alias("n_tokens"), (F.col("n_known") / n).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base_score") / n).alias("base_score"), (F.col("score") / n).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document of the corpus is, by a model of the others."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lattice_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
