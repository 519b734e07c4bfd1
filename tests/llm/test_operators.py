"""Each operator on small invented rows, against plain Python or an exact round trip."""

import gzip
import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobscope.llm import (decontaminate, interleave, license_scan, main_text, ngram_lm, packing, quality_rules,
                          simhash, suffix_dedup, url_filter, warc)
from jobscope.llm.url_filter import Rule

SYLLABLES = ["ka", "lo", "mi", "ru", "té", "so", "ven", "dar"]


def words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: plain ones, copies, near copies, shared passages, odd and missing values."""
    shared = words(99, 60)
    texts = [words(i, 80) for i in range(12)]
    texts += [texts[0], texts[1] + " more", f"{words(20, 30)} {shared} {words(21, 30)}", f"{words(22, 9)}\n{shared}",
              "", None, " \t\n", "one", texts[2] * 2, "spam " * 50, words(30, 6000)]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(3, texts[3], "x", 3), (None, texts[5], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string, _place long")


def test_quality_measures(docs):
    found = quality_rules.with_quality(docs, out="q").select("text", "quality", "q.*").collect()
    assert len(found) == docs.count()
    for row in found:
        tokens = (row.text or "").encode().split()
        windows = defaultdict(list)
        for i in range(len(tokens) - 7):
            windows[tuple(tokens[i:i + 8])].append(i)
        repeated = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        assert (row.n_words, row.n_repeat_words) == (len(tokens), len(repeated))
        assert row.base_failed == (len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens))


def test_license_notices(spark):
    rows = [("Released under the MIT-License. cc by by NC, CC BY NC!",), ("Under the\nMIT  license under the mit license",),
            ("Permission is hereby granted, free of charge, to any person",), ("mit",), (None,), ("",)]
    found = [r[0] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "text string")).select("license").collect()]
    assert [(f.n_words, f.n_base, f.first_word, f.last_word, f.base_labels) for f in found] == [
        (12, 2, 1, 9, "cc-by-nc,mit"), (8, 2, 0, 4, "mit"), (10, 0, None, None, ""), (1, 0, None, None, ""),
        (0, 0, None, None, ""), (0, 0, None, None, "")]
    assert found[2].labels == "mit" and 0 < found[2].score < 1


def test_near_duplicates_match_all_pairs(docs):
    found = simhash.with_components(docs).collect()
    prints = {r.print for r in found}
    groups = {p: {q for q in prints if ((p ^ q) & (2 ** 64 - 1)).bit_count() <= simhash.MAX_BITS} for p in prints}
    for row in found:
        reached, waiting = set(), {row.print}
        while waiting:
            reached |= waiting
            waiting = set().union(*(groups[p] for p in waiting)) - reached
        assert row.component_id == min(r.doc_id for r in found if r.print in reached and r.doc_id is not None)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in found})


def test_interleaved_transforms_find_every_repeat():
    pick = random.Random(5)
    base = bytes(pick.choices(b"ab", k=500))
    for trial in range(30):
        strings = []
        for _ in range(pick.randint(1, 9)):
            a = pick.randint(0, 400)
            strings.append(bytes(pick.choices(b"xyz", k=pick.randint(0, 50))) + base[a:pick.randint(a, 500)])
        expected = defaultdict(list)
        for n, s in enumerate(strings):
            for i in range(len(s) - 99):
                expected[s[i:i + 100]].append((n, i))
        found = defaultdict(list)
        for n, i, group in zip(*(x.tolist() for x in interleave.repeats(strings, shard_count=1 + trial % 5))):
            found[group].append((n, i))
        assert sorted(map(sorted, found.values())) == sorted(v for v in expected.values() if len(v) > 1)


@pytest.mark.parametrize("many", [suffix_dedup.MANY_PIECES, 1])
def test_repeated_bytes(docs, monkeypatch, many):
    monkeypatch.setattr(suffix_dedup, "MANY_PIECES", many)
    rows = [(r.doc_id if r.doc_id is not None else suffix_dedup.LAST, (r.text or "").encode()) for r in docs.collect()]
    first = {}
    for place, data in rows:
        for i in range(len(data) - 99):
            first[data[i:i + 100]] = min(first.get(data[i:i + 100], (place, i)), (place, i))
    expected = []
    for place, data in rows:
        gone = set()
        for i in range(len(data) - 99):
            if first[data[i:i + 100]] < (place, i):
                gone.update(range(i, i + 100))
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        expected.append((len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
    found = suffix_dedup.with_repeats_removed(docs, digest_only=True).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, r.kept) for r in found) == sorted(expected)
    assert suffix_dedup.drop_repeats(docs).columns == docs.columns


def test_archives_round_trip(spark):
    body = "<p>é</p>" * 30
    rows = [(2, "http://a/2", body), (1, "http://a/1", body), (3, None, None), (4, "u\r\nX: y", "short"), (5, "u", "short"), (None, "n", body)]
    folder = warc.archive_folder(pages := spark.createDataFrame(rows, "page_id long, url string, html string"))
    archives = warc.write_archives(pages, folder)
    found = {r.page_id: r for r in warc.read_archives(archives, folder).collect()}
    assert len(found) == 6 and found[2].refers_to == 1 and found[2].payload is None and found[None].record_type == "revisit"
    assert bytes(found[1].payload) == body.encode() and found[2].payload_bytes == len(body.encode())
    assert found[2].payload_digest == hashlib.sha256(body.encode()).hexdigest()
    assert {found[i].record_type for i in (1, 3, 4, 5)} == {"response"} and found[4].url == "u X: y"


def test_damaged_archive_is_reported():
    import io
    packed = warc.record(1, "u", b"x" * 500, None, False)
    assert gzip.decompress(packed).startswith(b"WARC/1.1\r\n")
    with pytest.raises(ValueError, match="cut off"):
        list(warc.read_archive(io.BytesIO(packed + packed[:-30]), "a"))


def test_packed_pieces_rebuild_every_document(docs):
    from tokenizers import Tokenizer
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(docs).collect()
    expected = Counter()
    for r in docs.collect():
        expected[r.doc_id] += len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1
    assert sum(expected.values()) == sum(p.length for p in pieces)
    long = sorted((p for p in pieces if p.doc_id == 22), key=lambda p: p.start)
    text = docs.where("doc_id = 22").first().text
    assert b"".join(bytes(p.ids) for p in long) == packing.pack_ids([*tokenizer.encode(text, add_special_tokens=False).ids, 1])
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    for members in sequences.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == members[0].context <= 2048 and at & (at - 1) == 0


def test_language_model_beats_single_words_on_held_out_texts(spark):
    pick = random.Random(3)
    names = [f"w{i}" for i in range(40)]

    def chain(size: int) -> str:  # every word has two possible followers
        at, out = 0, []
        for _ in range(size):
            out.append(names[at])
            at = (at * 2 + pick.randint(0, 1)) % 40
        return " ".join(out)

    texts = spark.createDataFrame([(i, chain(60)) for i in range(200)] + [(200, None), (201, "new")], "doc_id long, text string")
    model = ngram_lm.train(texts.where("doc_id < 150"))
    found = {r.doc_id: r.lm for r in ngram_lm.score(texts, model).collect()}
    held_out = [found[i] for i in range(150, 200)]
    assert sum(r.score for r in held_out) > 0.4 * sum(r.base_score for r in held_out)
    assert (found[200].n_tokens, found[201].n_tokens, found[201].n_known) == (1, 2, 1)
    assert model.tokens == 150 * 61 and model.distinct == 41


@pytest.mark.parametrize("range_pairs", [2, 1 << 21])
def test_language_model_keeps_pairs_seen_once(spark, monkeypatch, range_pairs):
    monkeypatch.setattr(ngram_lm, "RANGE_PAIRS", range_pairs)  # followers of one word in one file or several
    texts = ["red green blue", "blue red grey", "green grey red blue", "grey"]
    lists = [["", *t.split(), ""] for t in texts]
    pairs = Counter(pair for words in lists for pair in zip(words, words[1:]))
    single = Counter(w for words in lists for w in words[1:])
    followers = Counter(before for before, _ in pairs)

    def chance(before: str, word: str) -> float:
        alone = (single[word] + 0.1) / (single.total() + 0.1 * (len(single) + 1))
        return (max(pairs[before, word] - 0.75, 0) + 0.75 * followers[before] * alone) / single[before]

    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    held_out = ["red green", "green blue red", "grey grey blue"]
    model = ngram_lm.train(docs)
    assert len(model.files) > 1 or range_pairs > 2
    found = ngram_lm.score(spark.createDataFrame(enumerate(held_out), "id int, text string"), model).orderBy("id").collect()
    for row, text in zip(found, held_out):
        words = ["", *text.split(), ""]
        assert row.lm.score == pytest.approx(sum(math.log10(chance(*pair)) for pair in zip(words, words[1:])), abs=0.02)
        alone = [(single[w] + 0.1) / (single.total() + 0.1 * (len(single) + 1)) for w in words[1:]]
        assert row.lm.base_score == pytest.approx(sum(map(math.log10, alone)))


def test_url_rules_reach_aliases(spark):
    rules = [Rule("allow", "com"), Rule("block", "bad.com", "/x/"), Rule("allow", "www.bad.com", "/x/")]
    rows = [(1, "http://A.bad.COM/x/1?q", None), (2, "https://www.bad.com/x/1", None), (3, "//nothing", None), (4, None, None),
            (5, "http://mirror.org/1", '<link href="http://bad.com/x/9" rel="canonical">'),
            (6, "http://other.org/2/", '<meta http-equiv=refresh content="0; url=http://mirror.org/1">'),
            (7, "http://fine.org/", '<link rel=canonical href="/home">')]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [found[i].verdict for i in range(1, 8)] == ["block", "allow", "allow", "allow", "block", "block", "allow"]
    assert (found[1].host, found[1].path, found[1].rule) == ("a.bad.com", "/x/1", "bad.com/x/")
    assert (found[3].host, found[4].path, found[5].rule) == ("", "", None)


def test_rules_with_a_closing_slash_reach_aliases(spark):
    rules = [Rule("allow", "com"), Rule("block", "net", "/es/")]
    link = '<link rel=canonical href="{}">'
    rows = [(1, "http://a.org/1", link.format("http://x.net/es/")),
            (2, "http://a.org/2", link.format("http://shop.com/")), (3, "http://y.net/es/3", link.format("http://a.org/2")),
            (4, "http://a.org/4", link.format("http://shop2.com")), (5, "http://y.net/es/5", link.format("http://a.org/4")),
            (6, "http://z.net/es/", None), (7, "http://a.org/7", link.format("http://z.net/es")),
            (8, "no address", link.format("http://x.net/es/")), (9, None, None)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == {1, 3, 5, 6, 7}


def test_relative_link_targets(spark):
    page = "https://a.org/x/y/1.html?q=1"
    canonical, refresh = '<link rel=canonical href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    cases = [(refresh.format("index2.html"), "https://a.org/x/y/index2.html"), (canonical.format("../a"), "https://a.org/x/a"),
             (canonical.format("?page=2&amp;s=1"), "https://a.org/x/y/1.html?page=2&s=1"), (canonical.format("/home"), "https://a.org/home"),
             (canonical.format("//b.org/1"), "https://b.org/1"), (canonical.format("http://b.org/2"), "http://b.org/2"),
             ('<base href="/z/">' + canonical.format("3"), "https://a.org/z/3")]
    rows = [(page, html) for html, _ in cases] + [(page, canonical.format("http://[1")), (page, canonical.format("mailto:me")), (page, None), (None, cases[0][0])]
    found = url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(found) == sorted((page, whole) for _, whole in cases)


def test_benchmark_passages_with_edits(spark):
    passage = words(7, 40)
    edited = passage[:50] + "#" + passage[51:120] + passage[122:]
    rows = [(1, f"{words(8, 50)} {passage} tail"), (2, "".join(c.upper() if c.isascii() else c for c in edited)), (3, words(9, 300)), (4, None), (5, passage[:60]), (1, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(70, passage), (71, "short"), (72, None)], "item_id long, text string")
    found = decontaminate.leaked_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 70), (2, 70)}
    assert {r.edits == 0 for r in found if r.doc_id == 1} == {True}
    assert decontaminate.drop_leaked(docs, benchmark).select("doc_id").orderBy("doc_id").collect() == [(3,), (4,), (5,)]


def test_cut_passages_belong_to_their_own_text():
    passage = words(7, 40)
    size = len(passage.encode())
    texts = [words(8, 50), passage[1:], words(9, 50), f"{words(10, 20)} {passage[:-1]}", words(11, 50)]
    found = decontaminate.leaks_in(texts, decontaminate.Passages([(70, passage)]))
    assert {leak[0] for leak in found} == {1, 3}
    assert found[0] == (1, 70, 0, size - 1, 1)
    assert all(0 <= start < end <= len(texts[text].encode()) for text, _, start, end, _ in found)


def least_edits(passage: bytes, text: bytes) -> int:
    """The fewest edits with which the passage stands anywhere in the text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def test_leaks_match_plain_edit_distance():
    pick = random.Random(1)
    passage = words(40, 25)[:110]
    texts = []
    for edits in range(14):
        text = list(passage)
        for _ in range(edits):
            text[pick.randrange(len(text))] = pick.choice(["", "#", "xy"])
        texts.append(f"{words(edits + 50, 5)} {''.join(text)} {words(edits + 70, 5)}")
    found = {leak[0]: leak[4] for leak in decontaminate.leaks_in(texts, decontaminate.Passages([(1, passage)]))}
    exact = {i: least_edits(passage.encode(), text.encode()) for i, text in enumerate(texts)}
    size = len(passage.encode())
    assert found == {i: edits for i, edits in exact.items() if edits <= int(size * decontaminate.EDIT_SHARE)}


def test_part_quotes_and_very_long_items():
    item, long_item = words(60, 60), words(61, 250_000)
    assert len(long_item) > 2_000_000 - 600_000
    half = item[:len(item) // 2]
    quote = long_item[700_000:700_400]
    texts = [f"{words(62, 20)} {half} {words(63, 20)}", words(64, 200), quote, f"{item} {words(65, 9)}"]
    found = decontaminate.leaks_in(texts, decontaminate.Passages([(1, item), (2, long_item)]))
    assert [leak[:2] for leak in found] == [(0, 1), (2, 2), (3, 1)]
    assert found[2][2:] == (0, len(item.encode()), 0)
    start, end = found[0][2:4]
    assert end - start >= len(half.encode()) - decontaminate.WINDOW // 2


@pytest.mark.parametrize("markup, text", [
    ('<article><p>see <a title="The hidden cost">one</a> and <a href="/hidden/x">two</a></article>', "see one and two"),
    ('<article><h2 id="related-work">Related</h2><section id="share-prices">Prices</section><p data-id="menu-3">Third</article>',
     "Related\nPrices\nThird"),
    ("<nav><a>Home</a><article><p>Text</article>", "Text"),
    ("<nav><article>Teaser</article></nav><main>Text</main>", "Text"),
    ('<article>Text<p hidden>no</p><div class="share-buttons">no</div></article>', "Text"),
])
def test_article_text_stays(markup, text):
    assert "\n".join(main_text.blocks_of(markup)[1]) == text


def test_step_groups_hold_equally_many_tokens(spark):
    docs = spark.createDataFrame([(i, words(i, 20 + 37 * i % 900)) for i in range(900)], "doc_id long, text string").coalesce(1)
    windows = packing.pack(docs).select("sequence_id", "context", "step_group").distinct().collect()
    groups = defaultdict(list)
    for w in windows:
        groups[w.step_group].append(w.context)
    assert all(len(set(held)) == 1 for held in groups.values())
    smaller = [held[0] for held in groups.values() if sum(held) < packing.STEP_TOKENS]
    assert len(smaller) == len(set(smaller)) < len(groups)
    assert max(map(sum, groups.values())) == packing.STEP_TOKENS


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "under the mit license", "a", "b", "c", "d")],
                                 "doc_id long, text string, _plain string, _row_id string, _row_hash string, _copy string")
    assert license_scan.scan_licenses(docs).select(docs.columns).collect() == docs.collect()
    assert simhash.keep_one_of_each(docs).collect() == docs.collect()
    docs = spark.createDataFrame([(1, words(1, 90), "a", "b", "c"), (2, words(1, 90), "d", "e", "f")],
                                 "doc_id long, text string, _digest string, _place string, removed string")
    found = suffix_dedup.with_repeats_removed(docs)
    assert sorted(found.select(docs.columns).collect()) == docs.collect()
    assert {r.doc_id: r.n_removed for r in found.collect()} == {1: 0, 2: len(words(1, 90).encode())}


def test_rules_need_the_beginning_of_their_path(spark):
    pages = spark.createDataFrame([("http://shop.com", ""), ("http://shop.com/", ""), ("shop.com/", ""), (None, None)], "url string, html string")
    found = url_filter.judge_urls(pages, [Rule("allow", "com")]).select("url", "rule", "verdict").collect()
    assert set(map(tuple, found)) == {
        (None, None, "allow"), ("http://shop.com", None, "allow"), ("http://shop.com/", "com/", "allow"), ("shop.com/", None, "allow")}


def test_main_text(spark):
    marked = ('<title>t</title><nav>Menu</nav><article><h1>Head&amp;</h1><p>a <b>b</b>c<br>d<p>e<div class="reader comments">no</div>'
              "<form>x</form></article><footer>f</footer>")
    plain = "<div>Home News Sport Culture Travel Weather Login Register</div><div>page {0} says q{0} r{0} s{0}</div>"
    rows = [(0, "http://h/0", marked), (-1, None, None)] + [(i, f"http://h/{i}", plain.format(i)) for i in range(1, 9)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Head&\na bc d\ne" and found[-1] == ""
    assert all("Sport" not in found[i] and f"q{i} r{i} s{i}" in found[i] for i in range(1, 9))


def test_main_text_without_a_menu_on_few_pages_of_a_large_host(spark):
    menu, pair = "Home News Sport Culture Travel Weather Login Register", "two pages only share these eight words here"
    rows = []
    for i in range(3 * main_text.PART_PAGES):
        extra = menu if i % 100 == 0 else pair if i in (1, 2) else ""
        rows.append((i, f"http://h/{i}", f"<div>{extra}</div><div>p{i} says q{i} r{i}</div>"))
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found} == {
        i: (f"{pair}\n" if i in (1, 2) else "") + f"p{i} says q{i} r{i}" for i, _, _ in rows}


def test_main_text_beside_a_marked_article(spark):
    menu = "Home News Sport Culture Travel Weather Login Register"
    page = "<h1>Headline {0}</h1><div>{1}</div><article><p>{1}<p>Story {0}</article>"
    rows = [(i, f"http://h/{i}", page.format(i, menu)) for i in range(4)] + [(4, "http://other/", page.format(4, menu))]
    rows += [(5, "http://nav/5", f"<div>{menu}</div>Five")] + [(i, f"http://nav/{i}", f"<nav>{menu}</nav>Page {i}") for i in (6, 7)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        i: f"Headline {i}\n{menu}\nStory {i}" for i in range(4)} | {
        4: f"Headline 4\n{menu}\n{menu}\nStory 4", 5: "Five", 6: "Page 6", 7: "Page 7"}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert quality_rules.with_quality(none).count() == license_scan.scan_licenses(none).count() == packing.pack(none).count() == 0
    assert simhash.with_components(none).count() == suffix_dedup.with_repeats_removed(none).count() == 0
    assert main_text.main_text(pages).count() == url_filter.judge_urls(pages, [Rule("allow", "com")]).count() == 0
    assert ngram_lm.score(none, ngram_lm.train(none)).count() == 0
    assert decontaminate.leaked_passages(none, none.select(F.lit(1).alias("item_id"), "text")).count() == 0
    folder = warc.archive_folder(pages)
    assert warc.read_archives(warc.write_archives(pages, folder), folder).count() == 0
