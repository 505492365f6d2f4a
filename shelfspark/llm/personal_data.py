"""Find personal data by anchors.

One Aho-Corasick pass over a text finds the characters and words that every
kind of personal data contains: an at-sign, a plus, a digit, the `://` of a
url, words such as `token`. From each anchor a small parser reads left and right to
the bounds of the item and checks it: octets of an address, Luhn's sum of a
card, digits of a phone number. Text without anchors costs only that one pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "login")
#: Words that announce a secret value, in upper or lower case.
CUES = ("token", "password", "passwd", "secret", "api_key", "apikey")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_VALUE = re.compile(r"[\x20\t]*[=:][\x20\t]*(\"[^\"\s]{8,}\"|'[^'\s]{8,}'|[^\s\"']{8,})")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]+")

_ANCHORS = ahocorasick.Automaton()
for _word in ("@", "+", "://", *"0123456789", *CUES):
    # Letters in any mix of cases.
    for _form in product(*({c, c.upper()} for c in _word)):
        _ANCHORS.add_word("".join(_form), _word)
_ANCHORS.make_automaton()


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each item, in code points, by start and kind.

    Spans of one kind don't overlap; where an item's form fits but its check
    fails, the search for that kind goes on behind it."""
    spans: list[tuple[int, int, str]] = []
    after = dict.fromkeys(KINDS, 0)
    run = 0  # end of the digits that were read last
    for last, anchor in _ANCHORS.iter(text):
        if anchor == "@":
            start, floor = last, after["email"]
            while start > floor and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                spans.append((start, m.end(), "email"))
                after["email"] = m.end()
        elif anchor == "+":
            if m := _PHONE.match(text, last):
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans.append((last, m.end(), "phone"))
        elif anchor == "://":
            if m := _LOGIN.match(text, last + 1):
                spans.append((last + 1, m.end(), "login"))
        elif anchor in CUES:
            if last >= after["secret"] and (m := _VALUE.match(text, last + 1)):
                spans.append((m.start(1), m.end(), "secret"))
                after["secret"] = m.end()
        elif last >= run:
            run = _DIGITS.match(text, last).end()
            if last >= after["ip"] and (m := _ADDRESS.match(text, last)):
                after["ip"] = m.end()
                parts = [x.lstrip("0") for x in m.groups()]
                if all(len(x) <= 3 and int(x or 0) <= 255 for x in parts):
                    spans.append((last, m.end(), "ip"))
            if last >= after["card"] and (m := _CARD.match(text, last)):
                after["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    spans.append((last, m.end(), "card"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = [[{"kind": k, "start": a, "end": b} for a, b, k in find(t or "")] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans: array of kind, start, end) of every row of docs (doc_id,
    text). A null or empty text has no spans; repeated rows stay, other columns
    are not read."""
    return docs.select("doc_id", "text").mapInArrow(_spans, "doc_id long, spans array<struct<kind string, start long, end long>>")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the items of each kind, a digest of those of the first four kinds, and all spans."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in batch.column("spans").to_pylist():
                counts = [sum(s["kind"] == k for s in spans) for k in KINDS[:4]]
                text = [(s["kind"], f"{s['kind']}:{s['start']}:{s['end']}") for s in spans]
                base = ",".join(t for k, t in text if k in KINDS[:4])
                rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(t for _, t in text)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            cols = [pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *cols], ["doc_id", *(f"n_{k}" for k in KINDS[:4]), "base_sha256", "spans"])

    return personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet")).mapInArrow(
        digest, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )
