"""Whole results over small invented tables, against plain Python."""

import hashlib
import os
import random
import re
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from jobscope.llm import queries

NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
NOUNS = ("river bridge garden window letter harbour engine forest market winter painter bottle candle ladder mirror pocket "
         "saddle tunnel valley wagon anchor barrel copper dragon feather glacier hammer island jungle kettle lantern meadow").split()
COMMON = "the and of to in that with for was it".split()
BENCHMARK = "Which planet of the seven outer worlds has the shortest day, and how many hours does that day last on its equator?"


def prose(seed: int, count: int = 120) -> str:
    """Sentences of nouns and common words, made up for these tests."""
    pick = random.Random(seed)
    said = [pick.choice(COMMON if i % 2 else NOUNS) for i in range(count)]
    return " ".join(word + "." if i % 11 == 10 else word for i, word in enumerate(said))


TEXTS = {
    1: prose(1), 2: prose(2), 3: prose(1), 4: f"{prose(4)} {BENCHMARK} {prose(5)}", 5: "too short", 6: None, 7: "",
    8: f"{prose(8)}\nReleased under the MIT-License; CC BY NC by nc. Apache License, Version 2 ü", 9: prose(9, 4000),
    10: "cc by cc by nc under the under the mit license", 11: "Über alles \x01 naïve  İstanbul",
}
URLS = [None, "", "no scheme", "http://a.com/x", "HTTP://Example.COM/en/x?q", "https://www.example.com/en/", "http://www.example.com/en",
        "http://shop.net/es/1", "http://net/fr/", "http://x.net/de/", "http://badexample.com/en/", "ftp://b.org#frag", "http://c.com"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in TEXTS.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    pages = [(i, url, [None, "", "ü" * 50, "a" * 99, "b" * 5000][i % 5]) for i, url in enumerate(URLS)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_license_places(spark, folder):
    found = {r.doc_id: r for r in queries.scan_licenses(spark, folder).collect()}
    assert found.keys() == TEXTS.keys()
    for doc_id, text in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        places = [(i, label) for notice, label in NOTICES.items() for i in range(len(words))
                  if words[i:i + len(notice.split())] == notice.split()]
        starts = [i for i, _ in places]
        row = found[doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p[1] for p in places})))


def test_archived_payloads(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = {r.page_id: r for r in queries.archive_pages(spark, folder).collect()}
    assert found.keys() == pages.keys()
    for page, payload in pages.items():
        first = min(p for p, other in pages.items() if other == payload)
        revisit = len(payload) >= 100 and first != page
        assert tuple(found[page])[:5] == (page, len(payload), hashlib.sha256(payload).hexdigest(),
                                          "revisit" if revisit else "response", first if revisit else None)


def test_packed_ids(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = queries.pack_documents(spark, folder).collect()
    for doc_id, text in TEXTS.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for piece in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            held = b"".join(i.to_bytes(4, "little") for i in ids[at:at + piece.length])
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), zlib.crc32(held))
            at += piece.length
        assert at == len(ids)
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 2048


def test_url_rules(spark, folder):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]
    for row in queries.judge_urls(spark, folder).collect():
        rest = re.split("://", URLS[row.page_id] or "", maxsplit=1)[1:]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest[0], re.S).groups() if rest else ("", "")
        host = lower_ascii(host)
        fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
        best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
        assert (row.host, row.path, row.rule) == (host, path, best and best[1] + best[2])
        assert best is None or row.verdict == best[0]


def test_fingerprints(spark, folder):
    for row in queries.group_near_duplicates(spark, folder).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(TEXTS[row.doc_id]))
        runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fingerprint == f"{bits:016x}"


def test_pipeline_keeps_clean_documents_only(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert len(kept & {1, 3}) == 1  # copies
    assert kept - {1, 3} == {2, 8, 9}  # neither short, empty and missing texts nor the one with a benchmark question
