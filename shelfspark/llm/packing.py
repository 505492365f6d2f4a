"""Pack tokenized documents into fixed-length sequences, in order.

Documents are tokenized and laid end to end. Dynamic programming chooses where
one sequence ends and the next begins: at the end of a document for free, at the
end of a sentence for a small penalty, within a long sentence for a larger one,
so that padding plus penalties is least. The cheapest start of a sequence is
the least of a sliding window, kept in a monotone queue, so a cut costs the same
however long the sequences are.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

END = 1
#: Penalty in tokens for a sequence that ends inside a document at a sentence's end, and inside a sentence.
AT_SENTENCE, IN_SENTENCE = 2, 8
#: Tokens between possible cuts in a sentence, and tokens that are packed at a time.
STRIDE, CHUNK = 64, 1 << 21

_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_CONTROL_SPACE = re.compile("[\x1c-\x1f]")


class WordIds(dict):
    """word -> its token ids (little-endian unsigned 32-bit), for tokenizers that
    drop white space and never join words. Words repeat, so nearly all of a
    corpus is looked up. A word of plain Latin letters and marks is split as the
    tokenizer would and its parts go straight to the model; others go through the
    whole tokenizer. Parts are held as words of their own. Long words with capitals
    or marks are rare and too many to hold: their parts are joined each time."""

    def __init__(self, spec: str, most: int = 2_000_000, short: int = 8):
        super().__init__()
        self.whole = Tokenizer.from_str(spec)
        self.most, self.short = most, short
        shape = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.shape = {i: shape.pre_tokenize_str(chr(i))[0][0] for i in range(256) if chr(i).lower() == chr(i) and not chr(i).isspace()}

    def encode(self, text: str) -> bytes:
        if _CONTROL_SPACE.search(text):
            return self._whole(text)
        if len(self) > self.most:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > 100:
            return self._whole(word)
        if max(word) > "\xff" or "<|" in word:
            self[word] = ids = self._whole(word)
            return ids
        low = word.lower()
        if low.isalpha():
            parts = [low]
        elif low[:-1].isalpha() and low[-1] in ".,":
            parts = [low[:-1], low[-1]]
        else:
            parts = _SPLIT.findall(low)
        if parts == [word]:
            tokens = self.whole.model.tokenize(word.translate(self.shape))
            self[word] = ids = np.array([t.id for t in tokens], "<u4").tobytes()
            return ids
        ids = b"".join(map(self.__getitem__, parts))
        if len(word) <= self.short:
            self[word] = ids
        return ids


def choose_cuts(at: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """Positions from 0 to at[-1] at which sequences begin and end, with the least
    padding plus penalties. `at`: possible cuts in order, from 0 on, no two more
    than `length` apart. A sequence as long as a power of two has no padding."""
    spots, costs = at.tolist(), penalty.tolist()
    index = {p: i for i, p in enumerate(spots)}
    powers = [1 << k for k in range(length.bit_length()) if 1 << k < length]
    best, back = [0.0], [0]
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # (cost + position) of starts in reach, least first
    for j in range(1, len(spots)):
        end = spots[j]
        while spots[queue[0][1]] < end - length:
            queue.popleft()
        cost, start = queue[0][0] + length - end, queue[0][1]
        if cost > 0:
            for p in powers:
                i = index.get(end - p)
                if i is not None and best[i] < cost:
                    cost, start = best[i], i
        cost += costs[j]
        best.append(cost)
        back.append(start)
        key = cost + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(spots) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [spots[i] for i in reversed(cuts)]


def possible_cuts(ids: np.ndarray, ends: np.ndarray, closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of documents, which end before `ends`, may be cut, and at what penalty."""
    total = int(ends[-1])
    price = np.full(total + 1, np.inf)
    price[::STRIDE] = IN_SENTENCE
    price[[total - (1 << k) for k in range(length.bit_length()) if 1 << k < total]] = IN_SENTENCE
    price[1:][closes[ids]] = AT_SENTENCE
    price[ends] = price[0] = 0
    at = np.flatnonzero(np.isfinite(price))
    return at, price[at]


def _pack(spec, length: int, keep: Callable | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(spec.value)
        vocabulary = words.whole.get_vocab()
        closes = np.zeros(max(vocabulary.values()) + 2, bool)
        closes[[i for t, i in vocabulary.items() if re.fullmatch(r"[.!?]+(</w>)?", t)]] = True
        number = TaskContext.get().partitionId() << 32
        end = np.array([END], "<u4").tobytes()
        docs: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal number, held
            stream = np.concatenate([ids for _, ids in docs])
            ends = np.cumsum([len(ids) for _, ids in docs])
            cuts = np.array(choose_cuts(*possible_cuts(stream, ends, closes, length), length))
            first = ends - [len(ids) for _, ids in docs]
            edges = np.union1d(cuts, ends)[:-1]
            stops = np.append(edges[1:], ends[-1])
            doc, seq = np.searchsorted(ends, edges, "right"), np.searchsorted(cuts, edges, "right") - 1
            raw = memoryview(stream.tobytes())
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges.tolist(), stops.tolist())]
            columns = {
                "doc_id": pa.array([docs[d][0] for d in doc], pa.int64()), "start": edges - first[doc], "length": stops - edges,
                "ids_crc32": np.array(crc, np.int64), "doc_tokens": (ends - first)[doc], "sequence_id": number + seq, "offset": edges - cuts[seq],
            }
            if keep:
                columns["ids"] = pa.array([stream[a:b].astype(np.int32) for a, b in zip(edges, stops)], pa.list_(pa.int32()))
            number += len(cuts) - 1
            docs.clear()
            held = 0
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c.astype(np.int64)) for c in columns.values()], list(columns))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.frombuffer(words.encode(text or "") + end, "<u4")
                docs.append((doc_id, ids))
                held += len(ids)
                if held >= CHUNK:
                    yield flush()
        if docs:
            yield flush()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Pieces of the documents (doc_id, text) in sequences of at most `length` tokens.

    Per piece: doc_id, start (its document's tokens before it), length,
    ids_crc32, doc_tokens, sequence_id, offset in the sequence, and with_ids
    its ids. A document is its text's ids and the end id 1; a null or empty
    text is the end id alone. Documents keep their order within a partition,
    and each of its ids lies in one piece. Repeated rows are packed each;
    other columns are not read. `tokenizer`: path of a vocabulary file, which
    the driver reads and sends to the tasks.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(_pack(spec, length, with_ids), schema + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
