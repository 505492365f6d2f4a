"""Training-data operators against plain-Python versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import re
import time
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfspark.llm import lattice_lm, line_dedup, main_text, mixing, ngram_join, packing, personal_data, quality_rules, url_reputation, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def text_of(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared line, odd rows, and a column whose name operators use themselves."""
    base, line = text_of(1, 120), text_of(2, 12)
    near = [" ".join(w if i != k else "other" for i, w in enumerate(base.split())) for k in (20, 60, 90)]
    texts = [base, base, *near, *[f"{text_of(10 + k, 60)}\n{line}\n{line.upper()} " for k in range(6)], None, "", "one two", "one two", "é" * 5000, text_of(3, 4000)]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], 0, "x") for i, t in enumerate(texts)]
    rows += [(None, "a row without id", "en", "a", 0, "x"), (5, texts[5], "en", "a", 0, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_all_pairs(docs):
    rows = [(r.doc_id, set(ngram_join.ngram_set(r.text, 5).tolist())) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j in range(i):
            b = rows[j][1]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for (i, _), g in zip(rows, group):
        least[g] += [i] if i is not None else []
    want = Counter((i, len(s), min(least[g], default=None)) for (i, s), g in zip(rows, group))
    assert Counter(map(tuple, ngram_join.near_duplicates(docs, meeting=2).collect())) == want


def test_one_row_of_each_group_stays_where_ids_repeat_or_lack(spark):
    a, b, c, d, e = (text_of(100 + k, 60) for k in range(5))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (None, e), (None, e), (None, a), (None, ""), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, corpus_pipeline.keep_one_of_each(spark, table, "").collect()))
    assert got == Counter([(1, a), (2, b), (3, c), (3, d), (None, e), (None, ""), (None, "")])


def test_ngram_sets_of_a_large_batch_come_in_small_ones():
    texts = [f"text number {i} of a large batch" for i in range(2500)]
    large = pa.RecordBatch.from_pydict({"doc_id": range(2500), "text": texts})
    made = list(ngram_join._sets(5)([large]))
    assert [len(b) for b in made] == [1000, 1000, 500]
    assert pa.Table.from_batches(made)["doc_id"].to_pylist() == list(range(2500))


def test_prefix_tree_walk_finds_what_sets_say():
    rng = np.random.default_rng(0)
    for _ in range(300):
        probe = np.unique(rng.integers(0, 60, 40).astype(np.uint64))
        members = [np.unique(np.concatenate([rng.choice(probe, 25), rng.integers(0, 60, k).astype(np.uint64)])) for k in (0, 3, 9, 30)]
        want = [100 * len(np.intersect1d(probe, m)) >= 75 * len(np.union1d(probe, m)) for m in members]
        assert ngram_join.linked(probe, members, 75) == want


def test_repeated_lines(docs):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    held, last = Counter(), {}
    for i, t in rows:
        for k in {key(x) for x in t.split("\n")}:
            held[k] += 1
            last[k] = max(last.get(k, -1), -1 if i is None else i)
    want = Counter()
    for i, t in rows:
        kept = [x for x in t.split("\n") if len(key(x)) < 40 or held[key(x)] < 5 or last[key(x)] == (-1 if i is None else i)]
        want[(i, "\n".join(kept), len(t.split("\n")) - len(kept))] += 1
    got = line_dedup.drop_repeated_lines(docs, batches=2)
    assert got.columns[:-1] == docs.columns
    assert Counter(map(tuple, got.select("doc_id", "text", "lines.n_dropped").collect())) == want


def test_text_statistics_and_rules(spark, docs):
    for r in quality_rules.text_stats(docs).collect():
        w = WORD.findall(r.row.text or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        inside = {k + d for k, g in enumerate(zip(w, w[1:], w[2:])) if seen[g] > 1 for d in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
    junk = [(i, text_of(i, 80) if i % 3 else text_of(i, 80).replace(" ", "### "), "en", "a", 0, "x") for i in range(300)]
    many = spark.createDataFrame(junk, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)], "doc_id long, quality int")
    rules = quality_rules.learn_from(many, labels)
    got = quality_rules.quality_verdicts(many, rules).filter("kept").select("row.*")
    assert {r.doc_id for r in got.collect()} == {i for i in range(300) if i % 3}
    assert quality_rules.learn_from(many, labels.limit(0)) == []


def test_mixture_reaches_targets(docs):
    plan = mixing.plan_mix(mixing.measured(docs, ["doc_id", "source"]), block=4).collect()
    taken, target = Counter(), {}
    for r in plan:
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
        assert r.taken <= 2 * r.size
    assert all(abs(taken[s] - t) <= 16 for s, t in target.items())
    words = Counter()
    for r in mixing.mix(docs, block=4).collect():
        words[r.source] += len(WORD.findall(r.text))
    assert words == +taken


def test_packing_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordIds(open(path, encoding="utf-8").read())
    pieces = packing.pack_documents(docs, path, length=256, with_ids=True).collect()
    fill = defaultdict(list)
    for p in pieces:
        fill[p.sequence_id].append((p.offset, p.length))
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    for parts in fill.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 256
    got = Counter()
    for i in {p.doc_id for p in pieces} - {5}:
        got[(i, tuple(x for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start) for x in p.ids))] += 1
    want = Counter((r.doc_id, (*words.whole.encode(r.text or "", add_special_tokens=False).ids, 1)) for r in docs.collect() if r.doc_id != 5)
    assert got == want


def test_word_ids_equal_the_tokenizer_for_every_latin_character():
    words = packing.WordIds(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    for c in map(chr, range(256)):
        for text in (c, f"a{c}b", f"a{c}", f"{c}{c}.", f"1{c}\x01"):
            assert np.frombuffer(words.encode(text), "<u4").tolist() == words.whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_personal_data_spans():
    # Invented contacts and secrets, and a standard test card number.
    text = "write é.b@mail.example.com or +1 (443) 555-5793, 10.0.0.256 10.0.0.1, 4111 1111 1111 1111; token = \"abcdef012345\""
    found = [(k, text[a:b]) for a, b, k in personal_data.find(text)]
    assert found == [("email", ".b@mail.example.com"), ("phone", "+1 (443) 555-5793"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("secret", '"abcdef012345"')]
    for cue in ("Password: ", "API_KEY=", "SECRET = ", "apiKey:", "é İ Token="):
        assert personal_data.find(cue + "abcdef-ghijk") == [(len(cue), len(cue) + 12, "secret")]
    assert personal_data.find("") == [] and personal_data.find("9" * 100_000) == []


def test_main_text():
    page = (
        "<html><head><title>t</title><script>a('</p>')</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy, now.</div>"
        "<article><h1>A &amp; B</h1><p>Long  text,\nwith <b>bold</b> words.<p>Short.</article><div id=comments><p>I agree, really.</p></div><footer>x</footer>"
    )
    assert main_text.main_text(page) == "A & B\n\nLong text, with bold words.\n\nShort."
    assert main_text.main_text("") == main_text.main_text("<p></p>") == main_text.main_text("<script>x") == ""


STORY = [f"Paragraph {i} tells, at some length, what happened. " * 6 for i in range(10)]
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in STORY)


def shown(page: str) -> list[str]:
    return main_text.main_text(page).split("\n\n")


def test_main_text_keeps_lists_and_table_cells():
    data = "<ul><li>one<li>two</ul><table><tr><th>Year<th>Sum<tr><td>1999<td>5</table>"
    want = [*map(str.strip, STORY), "one", "two", "Year", "Sum", "1999", "5"]
    for tag in ("div", "article"):
        assert shown(f"<body><nav>Home</nav><{tag}>{PARAGRAPHS}{data}</{tag}><footer>x</footer>") == want


def test_main_text_takes_only_whole_names_for_furniture():
    story = [*map(str.strip, STORY)]
    side = "<div class='sidebar'>Side.</div><div class='related-posts'>More.</div><div id=comments>I agree.</div>"
    assert shown(f"<div class='content has-sidebar'>{PARAGRAPHS}{side}</div>") == story
    assert shown(f"<article class='post comments-open'>{PARAGRAPHS}{side}</article>") == story
    assert shown(f"<article>{PARAGRAPHS}<h2 id=related>A</h2><section id='related-work'>B</section>{side}</article>") == [*story, "A", "B"]
    # Elements around the article, whatever their names.
    assert shown(f"<form><div class=sidebar><h1>T</h1>{PARAGRAPHS}{side}</div></form>") == ["T", *story]
    assert shown(f"<div><header><h1>T</h1></header>{PARAGRAPHS}</div>") == ["T", *story]
    assert shown(f"<div><h1>T</h1><p>Short one.</div><div class=related><article>{PARAGRAPHS}</article></div>")[:2] == ["T", "Short one."]
    assert shown(f"<div><h1>T</h1><p>Short one.</div><div id=comments>{PARAGRAPHS}</div>") == ["T", "Short one."]


def test_main_text_keeps_a_story_beside_article_cards():
    cards = "<div><article><h3>Other</h3><p>Short, teaser.</article><article><p>Next.</article></div>"
    assert shown(f"<body><div>{PARAGRAPHS}</div>{cards}")[: len(STORY)] == [*map(str.strip, STORY)]
    assert shown(f"<body><div>Welcome.</div><article>{PARAGRAPHS}</article>") == [*map(str.strip, STORY)]


def test_url_verdicts(spark):
    urls = ["https://A.Example.org/en/2?x", "http://b.example.org/es/1", "http://x.com/de/1", "http://x.com/fr#a", "http://x.com/en", None, "no scheme"]
    got = url_reputation.judge_pages(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got[:4]] == [
        ("a.example.org", "/en/2", "org/"), ("b.example.org", "/es/1", "example.org/es/"), ("x.com", "/de/1", "com/de/"), ("x.com", "/fr", None)]
    assert [r.verdict for r in got[:3]] == ["allow", "block", "block"] and (got[5].host, got[6].path) == ("", "")


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 9, 6).tolist()) for i in range(400)] + [(400 + i, [3] * 6) for i in range(50)]
    table = spark.createDataFrame([*rows, (900, None), (950, [1, None]), (None, [1] * 6)], "vec_id long, v array<long>")
    want = {(q, n + 1, i, -s) for q, v in rows if q % 50 == 0 for n, (s, i) in enumerate(sorted((-sum(map(int.__mul__, v, w)), i) for i, w in rows if i != q)[:5])}
    assert set(map(tuple, vector_search.top_inner_products(table, block=100).collect())) == want


def test_lattice_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a"]
    lattice = lattice_lm.Lattice(pieces, np.array([5, 5, 5, 5, 5]))
    p = {k: np.exp(v) for k, v in lattice.arcs.items() if v is not None}
    want = p["▁"] * p["a"] * p["b"] + p["▁"] * p["ab"] + p["▁a"] * p["b"]
    assert np.exp(lattice.log_probability("ab")) == pytest.approx(want)


def test_scores_count_every_document(docs):
    got = lattice_lm.lattice_scores(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    want = Counter((r.doc_id, len(WORD.findall(r.text or "")) + 1) for r in docs.collect())
    assert Counter((r.doc_id, r.n_tokens) for r in got) == want
    assert all(r.score < 0 and r.n_known <= r.n_tokens for r in got)


def targets_by_hand(sizes: dict, weights=(3, 1, 2)) -> dict:
    """150% of all words by weight; who reaches twice its size leaves the rest to the others."""
    weight = {s: Fraction(weights[i % 3]) for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    full: set = set()
    while True:
        rest = Fraction(3, 2) * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        share = {s: rest * weight[s] / sum(weight[t] for t in sizes if t not in full) for s in sizes if s not in full}
        above = {s for s, t in share.items() if t >= 2 * sizes[s]}
        if not above:
            return {s: float(share.get(s, 2 * sizes[s])) for s in sizes}
        full |= above


@pytest.mark.parametrize("sizes", [
    {"a": 3000, "b": 1000, "c": 2000}, {"a": 100, "b": 100, "c": 100, None: 100}, {"a": 10, "b": 0, "c": 90}, {None: 7},
    {"a": 1, "b": 1000, "c": 1, "d": 3, "e": 1}, {"a": 6, "b": 2, "c": 4, "d": 60, "e": 20, "f": 40},
])
def test_source_targets_equal_sharing_by_hand(spark, sizes):
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(targets_by_hand(sizes))


def test_addresses_padded_with_zeros():
    assert personal_data.find("0" * 5000 + "1.1.1.000") == [(0, 5009, "ip")]
    assert personal_data.find("0" * 5000 + "256.1.1.1") == personal_data.find("9" * 5000 + ".1.1.1") == []


def test_main_text_reads_odd_tags():
    assert shown("<p title=it's>Hello</p><p>it's two</p>") == ["Hello", "it's two"]
    assert shown("<p a=\"b>c\" d = 'e>f'>Hi</p>") == ["Hi"]
    start = time.monotonic()
    assert main_text.main_text("<a " * 350_000) == main_text.main_text("<!x" * 350_000) == ""
    assert time.monotonic() - start < 5
    assert shown("<div>x" * 3000) == ["x"] * 3000


def test_hosts_under_a_shared_suffix_are_judged_apart(spark):
    hosts = [(f"h{i}.bad.co.uk", 0) for i in range(60)] + [(f"h{i}.com", 1) for i in range(60)] + [("fine.co.uk", None), ("new.bad.co.uk", None)]
    mean = {r.host: r["mean"] for r in url_reputation.host_reputation(spark.createDataFrame(hosts, "host string, good int")).collect()}
    assert mean["new.bad.co.uk"] < mean["fine.co.uk"]


def test_base_scores_equal_an_add_one_model(docs):
    rows = [(r.doc_id, WORD.findall((r.text or "").lower()) + [None]) for r in docs.collect()]
    seen = Counter(w for i, words in rows if i is None or zlib.crc32(str(i).encode()) % 7 != 2 for w in words)
    n, kinds = sum(seen.values()), len(seen)
    want = {(i, len(w), sum(x in seen for x in w), n, round(sum(math.log10((seen[x] + 1) / (n + kinds + 1)) for x in w), 6)) for i, w in rows}
    got = lattice_lm.lattice_scores(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got} == want


def test_pipeline_packs_the_clean_documents(spark, medium):
    """From end to end: what is packed comes from the documents, and none of it is labelled junk."""
    pieces = corpus_pipeline.run(spark, medium).select("doc_id", "length").collect()
    bad = {r.doc_id for r in spark.read.parquet(f"{medium}/labels.parquet").filter("quality = 0").collect()}
    ids = {r.doc_id for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    found = {p.doc_id for p in pieces}
    assert len(found) > len(ids) / 2 and found <= ids and len(found & bad) <= 0.1 * len(bad)


def test_empty_tables(spark, docs):
    none = docs.filter(F.lit(False))
    tokens = os.environ["TOKENIZER_DIR"]
    assert lattice_lm.lattice_scores(none, os.path.join(tokens, "piece_bpe_32k.model")).count() == 0
    assert packing.pack_documents(none, os.path.join(tokens, "word_bpe_49k.json")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.quality_verdicts(none, quality_rules.learn_from(none, labels)).count() == 0
    assert vector_search.top_inner_products(spark.createDataFrame([], "vec_id long, v array<long>")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_pages(pages).count() == url_reputation.judge_pages(pages).count() == 0
    assert ngram_join.near_duplicates(none).count() == line_dedup.drop_repeated_lines(none).count() == mixing.mix(none).count() == 0
    assert personal_data.personal_data(none).count() == 0
