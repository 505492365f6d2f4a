"""Text expressions: trimming, tokens, n-grams, title keys and store labels.

All of these are built from native Spark expressions so they run inside
whole-stage code generation. Regular expressions use Java's `(?U)` flag so that
`\\s`, `\\d` and `\\b` follow Unicode rules: a no-break space is white space
and an accented letter is a word character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip Unicode white space (tabs and no-break spaces included) from both ends."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is null or holds only white space."""
    c = col_of(c)
    return c.isNull() | (utrim(c) == "")


def tokenize(c: Column | str, min_len: int = 2) -> Column:
    """Lower-cased white-space tokens of at least `min_len` characters; null gives []."""
    parts = F.split(F.lower(F.coalesce(col_of(c), F.lit(""))), r"(?U)\s+")
    return F.filter(parts, lambda t: F.char_length(t) >= min_len)


def char_ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Character n-grams inside each token, left to right, never spanning tokens.

    Order and duplicates are kept; tokens shorter than `n` contribute nothing.
    """
    toks = F.filter(col_of(tokens), lambda t: F.char_length(t) >= n)
    return F.flatten(
        F.transform(
            toks,
            lambda t: F.transform(
                F.sequence(F.lit(1), F.char_length(t) - n + 1),
                lambda i: F.substring(t, i, n),
            ),
        )
    )


def name_ngrams(c: Column | str, n: int = 2) -> Column:
    """Search n-grams of an English name: tokenize, then character n-grams."""
    return char_ngrams(tokenize(c), n)


# Brand words removed from store and place titles before matching, per chain
# profile. The order of the alternatives matters: the first that matches at a
# position wins, and word boundaries are ignored.
TITLE_BRAND_WORDS = {
    "BHX": r"(siêu thị|bách hóa xanh|bách hoá xanh|xanh|bhx)",
    "WM": r"(siêu thị|cửa hàng|ch|winmart\+?|vinmart\+?|win\+?|wm\+?|wm|win)",
}


def normalize_title(c: Column | str, profile: str) -> Column:
    """Match key of a store or place title for one chain profile.

    BHX: lower-case, delete brand words, collapse white space, trim.
    WM: the same, but after deleting brand words every character other than an
    ASCII letter, digit or white space is deleted too, so accented letters go.
    """
    t = F.lower(F.coalesce(col_of(c), F.lit("")))
    t = F.regexp_replace(t, TITLE_BRAND_WORDS[profile], "")
    if profile == "WM":
        t = F.regexp_replace(t, r"(?U)[^a-zA-Z0-9\s]", "")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return utrim(t)


def normalize_title_by(c: Column | str, profile: Column | str) -> Column:
    """`normalize_title` with the profile taken from a column ('BHX' or 'WM')."""
    p = col_of(profile)
    return (
        F.when(p == "BHX", normalize_title(c, "BHX"))
        .when(p == "WM", normalize_title(c, "WM"))
    )


def split_label(c: Column | str) -> tuple[Column, Column]:
    """Split `Name (address (note))` into a name and a cleaned location.

    The name is the trimmed text before the first '('. The location is the text
    up to the ')' that balances that first '(' (found by counting depth), or ''
    when there is none; parenthesised notes are then deleted and white space and
    commas stripped from its ends.
    """
    label = col_of(c)
    open_at = F.instr(label, "(")
    name = F.when(open_at > 0, utrim(F.substring_index(label, "(", 1))).otherwise(utrim(label))
    rest = _after_first_paren(label)
    chars = F.split(rest, "")
    # Walk the characters keeping (depth, index of the balancing ')').
    init = F.struct(F.lit(1).alias("depth"), F.lit(0).alias("close"), F.lit(0).alias("i"))

    def step(acc, ch):
        i = acc["i"] + 1
        depth = (
            F.when(acc["close"] > 0, acc["depth"])
            .when(ch == "(", acc["depth"] + 1)
            .when(ch == ")", acc["depth"] - 1)
            .otherwise(acc["depth"])
        )
        close = F.when((acc["close"] == 0) & (ch == ")") & (acc["depth"] == 1), i).otherwise(acc["close"])
        return F.struct(depth.alias("depth"), close.alias("close"), i.alias("i"))

    close = F.aggregate(chars, init, step)["close"]
    inner = F.when(close > 0, F.substring(rest, 1, close - 1)).otherwise(F.lit(""))
    loc = F.regexp_replace(inner, r"\([^)]*\)", "")
    loc = utrim(loc)
    loc = F.regexp_replace(loc, r"^,+|,+$", "")
    loc = utrim(loc)
    location = F.when(open_at > 0, loc).otherwise(F.lit(""))
    return name, location


def _after_first_paren(label: Column) -> Column:
    """Text after the first '(' (null when there is none)."""
    pos = F.instr(label, "(")
    return F.when(pos > 0, F.substring(label, pos + 1, 1 << 30))
