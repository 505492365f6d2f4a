"""Quantity rules on generated names equal the same rules run with Python's `re`.

The names are random combinations of made-up words, numbers and units.
"""

from __future__ import annotations

import random
import re

N = r"(\d+(?:\.\d+)?)"


def _conv(v, u):
    if u == "kg":
        return v * 1000, "g"
    if u in ("l", "lít"):
        return v * 1000, "ml"
    return v, u


def name_qty(s, u):
    m = re.search(r"(\d+)\s*[x×*]\s*" + N + r"\s*(ml|g|kg|l|lít)", s)
    if m:
        return _conv(float(m.group(1)) * float(m.group(2)), m.group(3))
    m = re.search(N + r"\s*(ml|g|kg|l|lít)\s*[x×*]\s*(\d+)", s)
    if m:
        return _conv(float(m.group(1)) * float(m.group(3)), m.group(2))
    ms = re.findall(N + r"\s*(g|ml|lít|kg|gói|l)\b", s)
    if ms:
        return float(ms[-1][0]), ms[-1][1]
    return 1.0, u


def quantity(name, unit, v):
    s, u = (name or "").lower(), (unit or "").lower()
    if u == "kg":
        return v * 1000, "g"
    if u == "lít":
        return v * 1000, "ml"
    m = re.search(N + r"\s*kg", s)
    if u not in ("g", "ml") and m:
        return float(m.group(1)) * 1000, u
    if u == "túi 1kg":
        return v * 1000, "túi"
    if u == "túi" and "trái" in s:
        return 700.0, u
    if u in ("hộp", "vỉ") and "quả" in s:
        counts = re.findall(re.escape(u) + r"\s*(\d+)", s)
        if counts:
            return float(sum(int(c) for c in counts)), u
    m = re.search(r"(thùng|lốc)\s*(\d+).*?" + N + r"\s*(g|ml)", s)
    if m:
        return float(m.group(2)) * float(m.group(3)), u
    m = re.search(N + r"\s*(g|ml|lít|kg|l)[^\d]*(?:lốc|thùng|combo|set|chai|lon|hũ)?\s*(\d+)", s)
    if m:
        return _conv(float(m.group(1)) * float(m.group(3)), m.group(2))
    nv, nu = name_qty(s, u)
    if nv == 0:
        return (1.0 if v == 0 else v), u
    return nv, nu


PARTS = ["thùng", "lốc", "hộp", "vỉ", "quả", "trái", "túi", "gói", "lon", "chai", "Sữa", "Bia", "x", "×", "*",
         "g", "ml", "kg", "l", "lít", "gói", "đường", "combo", ",", "(", ")", " ", " "]
UNITS = ["g", "ml", "kg", "lít", "túi", "túi 1kg", "hộp", "vỉ", "thùng", "lốc", "chai", "Gói", ""]


def random_name(rng):
    out = []
    for _ in range(rng.randint(1, 9)):
        if rng.random() < 0.4:
            out.append(str(rng.choice([0, 1, 2, 3, 4, 6, 10, 12, 24, 30, 75, 180, 250, 330, 500])) +
                       rng.choice(["", ".5", ""]))
        else:
            out.append(rng.choice(PARTS))
        out.append(rng.choice([" ", "", " "]))
    return "".join(out)


def test_generated_names_match_python_rules(spark):
    from shelfspark.functions.quantities import normalize_quantity

    rng = random.Random(11)
    rows = [(random_name(rng), rng.choice(UNITS), float(rng.choice([0, 1, 2, 250]))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "name string, unit string, v double")
    q = normalize_quantity("name", "unit", "v")
    got = [(r.name, r.unit, r.v, r.gv, r.gu) for r in df.select("name", "unit", "v", q["value"].alias("gv"), q["unit"].alias("gu")).collect()]
    bad = []
    for name, unit, v, gv, gu in got:
        wv, wu = quantity(name, unit, v)
        if (round(gv, 6), gu) != (round(wv, 6), wu):
            bad.append((name, unit, v, gv, gu, wv, wu))
    assert not bad, bad[:10]
