"""Main text of web pages by tag-path ratios.

A page is read into blocks of text, each under the path of tags that leads to
it. Blocks under one path play one part in the page, so a path's mean text
length and punctuation tell articles (long, punctuated) from lists of links. A
path's ratio is smoothed with those next to it in the page and fused with that
of the blocks beside it under the same parent. The paths that reach a share of
the page's best show which element holds the article. All blocks in there
belong to it, short ones, lists and table cells too, except page furniture:
navigation, advertising, comments and the like.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Elements that hold no article text, or none that is shown.
SKIPPED = frozenset("head nav footer aside script style noscript template iframe svg button select option textarea dialog menu object canvas".split())
#: Words that make a class, id or role the name of what stands around an article.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus dropdown footer gdpr"
    " masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: Words that such a name may have besides: `related-posts` is furniture, `related-work` and `has-sidebar` are not.
PLAIN = frozenset(
    "area bar block bottom box button buttons container footer form global group header holder inner item items left link links list main page panel"
    " posts primary right row secondary section site slot stories top unit wrap wrapper".split()
)
#: The marks that count on an `article` element, since comments are articles too.
REMARKS = frozenset(("comment", "comments"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are parts of an article and don't hold one by themselves.
PARTS = frozenset("p blockquote ul ol li dl dt dd table thead tbody tfoot tr th figure figcaption pre details section header hgroup".split()) | HEADINGS
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag ends an open element of its own group.
CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
SMOOTH = 0.25
#: Share of the best path's score that shows article text, and that which an article outside `article` and `main` elements has at least.
LEAST, RIVAL = 0.1, 0.5
#: Elements nested deeper are read as if they stood side by side, as browsers do.
DEEPEST = 512

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    # An unclosed tag runs to the end of the page. Quotes hold a value only right after the equals sign.
    r"|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attrs>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。，]")


class Block(NamedTuple):
    path: tuple[str, ...]
    #: Numbers of the elements around the text, outermost first, and of those among them that look like furniture.
    inside: tuple[int, ...]
    marks: tuple[int, ...]
    text: str


def is_furniture(tag: str, attrs: str, within: bool) -> bool:
    """Whether an element's class, id or role names page furniture as a whole. Headings
    are none, and the id of a section `within` an article names its topic."""
    if tag in HEADINGS or tag in ("html", "body", "main"):
        return False
    marks = REMARKS if tag == "article" else MARKS
    for kind, *value in _NAMES.findall(attrs):
        if kind.lower() == "id" and tag == "section" and within:
            continue
        for name in "".join(value).lower().split():
            words = set(_WORD.findall(name))
            if words & marks and words <= MARKS | PLAIN:
                return True
    return False


def blocks(page: str) -> tuple[list[Block], dict[int, set[str]]]:
    """The page's blocks of shown text, and for each element that looks like
    furniture which of `main`, `article`, `h1` and `p` it holds."""
    found: list[Block] = []
    held: dict[int, set[str]] = {}
    path: list[str] = []
    inside: list[int] = []
    skips: list[bool] = []
    marks: list[tuple[int, ...]] = []
    text: list[str] = []

    def flush() -> None:
        if text:
            if not (skips and skips[-1]) and (words := unescape("".join(text)).split()):
                found.append(Block(tuple(path), tuple(inside), marks[-1] if marks else (), " ".join(words)))
            text.clear()

    def close(k: int) -> None:
        flush()
        del path[k:], inside[k:], skips[k:], marks[k:]

    for number, m in enumerate(_TOKEN.finditer(page)):
        if m["text"]:
            text.append(m["text"])
            continue
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if m["end"]:
            if tag in path:
                close(len(path) - 1 - path[::-1].index(tag))
            else:
                flush()
            continue
        flush()
        for k in range(len(path) - 1, -1, -1):
            if path[k] in CLOSES.get(tag, "").split():
                close(k)
                break
            if path[k] in ("ul", "ol", "dl", "table", "div", "article", "section", "blockquote"):
                break
        if tag in VOID or m["attrs"].endswith("/") or len(path) >= DEEPEST:
            continue
        within = "article" in path or "main" in path
        around = marks[-1] if marks else ()
        marked = tag == "form" or tag == "header" and not within or bool(m["attrs"]) and is_furniture(tag, m["attrs"], within)
        if tag in ("main", "article", "h1", "p") and not marked:
            for k in around:
                held[k].add(tag)
        if marked:
            held[number] = {tag} & {"header", "form"}
            around += (number,)
        skips.append(bool(skips and skips[-1]) or tag in SKIPPED)
        marks.append(around)
        inside.append(number)
        path.append(tag)
    flush()
    return found, held


def path_scores(every: list[Block], smooth: float = SMOOTH) -> dict[tuple[str, ...], float]:
    """How much the blocks under each path look like an article's."""
    chars: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in every:
        for key in (b.path, b.path[:-1] + ("*",)):
            sums = chars[key]
            sums[0] += len(b.text)
            sums[1] += len(_PUNCTUATION.findall(b.text))
            sums[2] += 1
    ratio = {p: c / n * (1 + s / n) for p, (c, s, n) in chars.items()}
    order = list(dict.fromkeys(b.path for b in every))
    score = {}
    for i, p in enumerate(order):
        near = [ratio[q] for q in order[max(0, i - 1) : i] + order[i + 1 : i + 2]]
        smoothed = (1 - smooth) * ratio[p] + smooth * sum(near) / len(near) if near else ratio[p]
        score[p] = max(smoothed, ratio[p[:-1] + ("*",)])
    return score


def in_article(block: Block) -> bool:
    return "article" in block.path or "main" in block.path


def holders(found: list[Block], held: dict[int, set[str]], least: float) -> set[int]:
    """Elements that look like furniture but hold the article: it has its title or
    main element in there, and the rest of the page is slight beside it."""
    opened: set[int] = set()
    able = {k for k, parts in held.items() if parts & {"main", "article", "h1"} or {"form", "p"} <= parts}
    while able:
        groups: dict[int | None, list[Block]] = defaultdict(list)
        for b in found:
            groups[next((k for k in b.marks if k not in opened), None)].append(b)
        rest = groups.pop(None, [])
        if any(in_article(b) and b.path[-1] not in HEADINGS for b in rest):
            break
        score, k = max(((max(path_scores(groups[k]).values()), k) for k in able & set(groups)), default=(0, 0))
        if least * score <= max(path_scores(rest).values(), default=0):
            break
        opened.add(k)
    return opened


def title_header(found: list[Block], held: dict[int, set[str]], home: tuple[int, ...]) -> set[int]:
    """The header, if any, with a title that stands nearest around the elements `home`, but not at the page's top level."""
    near = []
    for b in found:
        for k in b.marks:
            depth = b.inside.index(k)
            if {"header", "h1"} <= held[k] and depth and b.path[depth - 1] not in ("html", "body") and home[:depth] == b.inside[:depth]:
                near.append((depth, -k))
    return {-max(near)[1]} if near else set()


def main_text(page: str, smooth: float = SMOOTH, least: float = LEAST) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there is none."""
    found, held = blocks(page)
    opened = holders(found, held, least)
    every = [b for b in found if opened.issuperset(b.marks)]
    if not every:
        return ""
    score = path_scores(every, smooth)
    best = max(score.values())
    # Beside an element that only looks like furniture, the rest of the page may be the article: it stays too.
    beside = {b.path for b in every if opened and not b.marks}
    if all(in_article(b) for b in every if score[b.path] >= RIVAL * best or b.path in beside):
        return "\n\n".join(b.text for b in every if in_article(b))
    shown = [b for b in every if score[b.path] >= least * best or b.path in beside]
    depth = len(commonprefix([b.inside[:-1] for b in shown]))
    while depth and shown[0].path[depth - 1] in PARTS:
        depth -= 1
    home = shown[0].inside[:depth]
    header = title_header(found, held, commonprefix([b.inside for b in every if score[b.path] == best]))
    opened |= header
    return "\n\n".join(b.text for b in found if opened.issuperset(b.marks) and (b.inside[:depth] == home or header.intersection(b.inside)))


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h or "") for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of pages (page_id, url, html).
    A null, empty or textless page gives an empty text; unclosed tags and cut-off
    pages are read as far as they go; repeated rows stay."""
    return pages.select("page_id", "url", "html").mapInArrow(_texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
