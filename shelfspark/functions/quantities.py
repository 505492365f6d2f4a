"""Pack quantity rules: net value and unit from the landed unit, value and name.

Both functions build one `CASE` expression of regular-expression tests, so a
whole listing table is normalized in a single projection with no Python.
Patterns search the lower-cased name; the first rule that applies wins.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.text import col_of

# A number: digits with an optional decimal point (no decimal comma).
NUM = r"(\d+(?:\.\d+)?)"
# Name patterns, used with Java's Unicode classes.
KG = r"(?U)" + NUM + r"\s*kg"
PACK = r"(?U)(thùng|lốc)\s*(\d+).*?" + NUM + r"\s*(g|ml)"
REVERSE = r"(?U)" + NUM + r"\s*(g|ml|lít|kg|l)[^\d]*(?:lốc|thùng|combo|set|chai|lon|hũ)?\s*(\d+)"
TIMES = r"(?U)(\d+)\s*[x×*]\s*" + NUM + r"\s*(ml|g|kg|l|lít)"
SIZE_FIRST = r"(?U)" + NUM + r"\s*(ml|g|kg|l|lít)\s*[x×*]\s*(\d+)"
PLAIN = r"(?U)" + NUM + r"\s*(g|ml|lít|kg|gói|l)\b"
# Count after a box or tray unit, as in "hộp 10 quả".
BOX_COUNT = {"hộp": r"(?U)hộp\s*(\d+)", "vỉ": r"(?U)vỉ\s*(\d+)"}


#: Every decimal digit of Unicode, which the patterns match, and the ASCII digit of its value.
_DIGITS = [chr(i) for i in range(128, sys.maxunicode) if unicodedata.category(chr(i)) == "Nd"]
_VALUES = "".join(str(unicodedata.digit(d)) for d in _DIGITS)


def _num(c: Column) -> Column:
    foreign = c.rlike(r"[^\x00-\x7F]")
    return F.when(foreign, F.translate(c, "".join(_DIGITS), _VALUES)).otherwise(c).try_cast("double")


def _found(s: Column, pattern: str) -> Column:
    return F.regexp_extract(s, pattern, 0) != ""


def _group(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx)


def _qty(value: Column, unit: Column) -> Column:
    return F.struct(value.cast("double").alias("value"), unit.alias("unit"))


def _converted(value: Column, unit: Column) -> Column:
    """Kilograms become grams and litres millilitres, value times 1000."""
    return (
        F.when(unit == "kg", _qty(value * 1000, F.lit("g")))
        .when(unit.isin("l", "lít"), _qty(value * 1000, F.lit("ml")))
        .otherwise(_qty(value, unit))
    )


def name_quantity(name: Column | str, unit: Column | str) -> Column:
    """Quantity read from the name alone: struct(value double, unit string).

    `count x size` or `size x count` with a weight or volume unit gives their
    product, converted to g or ml; otherwise the last plain `number unit`
    mention, not converted; otherwise 1 of the fallback unit.
    """
    s = F.lower(F.coalesce(col_of(name), F.lit("")))
    u = F.lower(F.coalesce(col_of(unit), F.lit("")))
    plain_n = F.regexp_extract_all(s, F.lit(PLAIN), 1)
    plain_u = F.regexp_extract_all(s, F.lit(PLAIN), 2)
    return (
        F.when(
            _found(s, TIMES),
            _converted(_num(_group(s, TIMES, 1)) * _num(_group(s, TIMES, 2)), _group(s, TIMES, 3)),
        )
        .when(
            _found(s, SIZE_FIRST),
            _converted(
                _num(_group(s, SIZE_FIRST, 1)) * _num(_group(s, SIZE_FIRST, 3)),
                _group(s, SIZE_FIRST, 2),
            ),
        )
        .when(
            F.size(plain_n) > 0,
            _qty(_num(F.element_at(plain_n, -1)), F.element_at(plain_u, -1)),
        )
        .otherwise(_qty(F.lit(1.0), u))
    )


def _sum_numbers(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + _num(x))


def normalize_quantity(
    name: Column | str, unit: Column | str, value: Column | str, from_name: Column | None = None
) -> Column:
    """Normalized net quantity: struct(value double, unit string).

    `value` must already be a double with the chain's default for a missing
    value. Rules, first match wins: kg and lít units scale by 1000; a kg weight
    in the name under another unit; 'túi 1kg'; a bag of fruit counts 700; box
    counts of eggs are summed; a pack of N x size; size then count; and finally
    the name-only quantity, where a zero falls back to the landed value.
    """
    s = F.lower(F.coalesce(col_of(name), F.lit("")))
    u = F.lower(F.coalesce(col_of(unit), F.lit("")))
    v = col_of(value).cast("double")
    if from_name is None:
        from_name = name_quantity(s, u)
    box_count = (
        F.when(u == "hộp", F.regexp_extract_all(s, F.lit(BOX_COUNT["hộp"]), 1))
        .when(u == "vỉ", F.regexp_extract_all(s, F.lit(BOX_COUNT["vỉ"]), 1))
    )
    return (
        F.when(u == "kg", _qty(v * 1000, F.lit("g")))
        .when(u == "lít", _qty(v * 1000, F.lit("ml")))
        .when(~u.isin("g", "ml") & _found(s, KG), _qty(_num(_group(s, KG, 1)) * 1000, u))
        .when(u == "túi 1kg", _qty(v * 1000, F.lit("túi")))
        .when((u == "túi") & s.contains("trái"), _qty(F.lit(700.0), u))
        .when(
            u.isin("hộp", "vỉ") & s.contains("quả") & (F.size(box_count) > 0),
            _qty(_sum_numbers(box_count), u),
        )
        .when(_found(s, PACK), _qty(_num(_group(s, PACK, 2)) * _num(_group(s, PACK, 3)), u))
        .when(
            _found(s, REVERSE),
            _converted(_num(_group(s, REVERSE, 1)) * _num(_group(s, REVERSE, 3)), _group(s, REVERSE, 2)),
        )
        .when(from_name["value"] == 0, _qty(F.when(v == 0, F.lit(1.0)).otherwise(v), u))
        .otherwise(from_name)
    )


def with_quantities(df, name: str, unit: str, value: Column, out: str = "qty"):
    """Add struct column `out` (value, unit) and `name_qty` (the name-only
    quantity) to `df`.

    The lower-cased name and unit and the name-only quantity are projected
    once as columns, so the rule expression refers to them instead of
    repeating their sub-expressions in every branch; this keeps the plan
    small to analyze and evaluates each regular expression once per row.
    """
    staged = (
        df.withColumn("_q_s", F.lower(F.coalesce(F.col(name), F.lit(""))))
        .withColumn("_q_u", F.lower(F.coalesce(F.col(unit), F.lit(""))))
        .withColumn("_q_v", value.cast("double"))
    )
    staged = staged.withColumn("name_qty", name_quantity(F.col("_q_s"), F.col("_q_u")))
    rule = normalize_quantity(F.col("_q_s"), F.col("_q_u"), F.col("_q_v"), from_name=F.col("name_qty"))
    return staged.withColumn(out, rule).drop("_q_s", "_q_u", "_q_v")
