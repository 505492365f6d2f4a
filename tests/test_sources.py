"""JSON document sources and sinks.

The documents written here are invented for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile
from shelfspark.sources.tables import read_documents


def test_read_documents_keeps_order_and_unwraps_oid(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    docs = [{"_id": {"$oid": "a" * 24}, "title": "Cửa hàng 1", "n": 1},
            {"_id": {"$oid": "b" * 24}, "title": None, "n": 2}]
    with open(os.path.join(folder, "stores.json"), "w", encoding="utf-8") as f:
        json.dump(docs, f, ensure_ascii=False, indent=2)
    df = read_documents(spark, folder, "_id struct<`$oid`: string>, title string, n bigint")
    rows = df.orderBy("pos").collect()
    assert [r.pos for r in rows] == [0, 1]
    assert [r["_id"]["$oid"] for r in rows] == ["a" * 24, "b" * 24]
    assert [r.title for r in rows] == ["Cửa hàng 1", None]
