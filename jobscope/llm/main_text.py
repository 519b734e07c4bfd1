"""The main text of web pages, without what a site repeats on its pages.

The token streams of all pages of one host are laid end to end and their suffixes ordered
by the first ``RUN`` tokens, which brings equal runs together.  Runs that stand on
``MIN_PAGES`` distinct pages are boilerplate, and every token they cover is dropped.  What
is left are the runs of the page's own.  Hosts are dealt into parts of about ``PART_PAGES``
pages, so no task holds a large host; each part counts the pages of its runs, and the sums
over the host decide.

Markup has two says in this.  A marked article (or main part) keeps all of its text: a run
counts, and is dropped, only where it stands outside.  And scripts, styles, menus, forms,
adverts, notices, comments and the like never are main text; they are known by element,
role and class name, and help to find their like on pages that do not mark them.

Character references are decoded, white space inside a block becomes one space, and
blocks are joined by line breaks in page order.  A missing page has the empty text;
repeated rows give the same text each and do not count as distinct pages.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.url_filter import host_of

RUN = 8
MIN_PAGES = 3
PART_PAGES = 200

#: Markup that is no text: comments, whole raw-text elements, tags and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LEFT_OUT = frozenset("aside button dialog footer form head menu nav select".split())
LEFT_OUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
LEFT_OUT_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                           "cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices popup "
                           "promo promotion related share sharing sidebar social sponsor sponsored subscribe toolbar "
                           "widget".split())
HEADER_NAMES = frozenset("header masthead topbar".split())


def left_out(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element holds no main text; headers count as such outside an article.

    Inside an article an id only names a place in the text, so it says nothing there."""
    if tag in LEFT_OUT or (tag == "header" and not inside):
        return True
    if len(attributes) < 4:
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        words = set(re.split(r"[^a-z0-9]+", value))
        if name == "class" or (name == "id" and not inside):
            if words & LEFT_OUT_NAMES or (not inside and words & HEADER_NAMES):
                return True
        elif name == "role" and words & LEFT_OUT_ROLES or name == "hidden" or (
                name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return True
    return False


def never_closed(page: str, tag: str, at: int, times: int) -> bool:
    """Whether an element that is open ``times`` over misses a closing tag in the rest of the page."""
    for mark in re.finditer(rf"<(/?){tag}\b", page[at:], re.I):
        times += -1 if mark[1] else 1
        if not times:
            return False
    return True


def one_line(parts: list[str]) -> str:
    """Text between tags with its references decoded and white space as single spaces."""
    return " ".join(references.unescape("".join(parts)).split())


def blocks_of(page: str) -> tuple[list[bool], list[str], str]:
    """For each block of text whether it stands in the marked article (or main part, if there is
    no article); the blocks; and all text of the elements that hold no main text."""
    places: list[str] = []
    blocks: list[str] = []
    depth = {"article": 0, "main": 0}
    part: list[str] = []
    others: list[str] = []
    skipped, nested = "", 0  # the element being left out and how often it is open

    def close() -> None:
        text = one_line(part)
        part.clear()
        if text:
            blocks.append(text)
            places.append("article" if depth["article"] else "main" if depth["main"] else "body")

    at = 0
    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            (others if skipped else part).append(page[at:mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        closing = bool(mark[2])
        if skipped:
            if tag in BLOCKS or tag == "br":
                others.append(" ")
            if tag == skipped:
                nested += -1 if closing else 1
            elif (skipped == "p" and tag in BLOCKS) or (tag in depth and not closing and never_closed(page, skipped, at, nested)):
                nested = 0  # such an element ends where the article or main part begins
            if nested > 0:
                continue
            ended, skipped = skipped, ""
            others.append(" ")
            if tag == ended and closing:
                continue
        if tag in BLOCKS:
            close()
        elif tag == "br":
            part.append(" ")
        if tag in depth:
            depth[tag] = max(depth[tag] + (-1 if closing else 1), 0)
        if not closing and tag not in VOID and left_out(tag, mark[4], bool(depth["article"] or depth["main"])):
            if tag in depth:
                depth[tag] -= 1
            skipped, nested = tag, 1
    (others if skipped else part).append(page[at:])
    close()
    marked = "article" if "article" in places else "main"
    return [place == marked for place in places], blocks, one_line(others)


def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        marked, blocks, others = zip(*[blocks_of(page or "") for page in batch["html"]]) if len(batch) else ((), (), ())
        yield batch.drop(columns="html").assign(marked=list(marked), blocks=list(blocks), others=list(others))


def token_stream(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all pages, end to end, as numbers; for each place a hash of the ``RUN`` tokens
    that start there; the page of each token; and where runs start that end on the same page and
    are not wholly inside its article.  What markup leaves out stands behind the rest of its page."""
    words: list[str] = []
    sizes, lengths, inside = [], [], []
    for marked, blocks, others in zip(group["marked"], group["blocks"], group["others"]):
        before = len(words)
        for mark, block in zip([*marked, False], [*blocks, others]):
            tokens = block.split(" ") if block else []
            words += tokens
            lengths.append(len(tokens))
            inside.append(mark)
        sizes.append(len(words) - before)
    numbers, distinct = pd.factorize(np.array(words, dtype=object))
    hashes = np.array([xxhash.xxh64_intdigest(t.encode()) for t in distinct], dtype=np.uint64)
    runs = np.zeros(max(len(words) - RUN + 1, 0), dtype=np.uint64)
    for k in range(RUN if len(runs) else 0):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[numbers[k:len(runs) + k]]
    page = np.repeat(np.arange(len(sizes)), sizes)
    outside = np.concatenate([[0], np.cumsum(~np.repeat(np.array(inside, dtype=bool), lengths))])
    start = np.flatnonzero((page[RUN - 1:] == page[:len(runs)]) & (outside[RUN:] > outside[:len(runs)])) if len(runs) else np.array([], int)
    return numbers.astype(np.int64), runs.view(np.int64), page, start


def count_runs(group: pd.DataFrame) -> pd.DataFrame:
    """The runs in one part of a host and the number of distinct pages that each stands on."""
    ranks, runs, page, start = token_stream(group)
    same = pd.factorize(pd.Series(["\n".join([*b, o]) for b, o in zip(group["blocks"], group["others"])]))[0]  # equal pages are one
    length = 1
    while length < RUN and len(runs):  # order suffixes by twice as many tokens each time
        following = np.append(ranks[length:], np.full(length, -1))
        ranks = np.unique(ranks << 32 | (following + 1), return_inverse=True)[1].astype(np.int64)
        length *= 2
    pairs, place = np.unique(ranks[start] << 32 | same[page[start]], return_index=True)
    _, first, on_pages = np.unique(pairs >> 32, return_index=True, return_counts=True)
    # Only other parts can add pages to a run.
    enough = on_pages >= (MIN_PAGES if group["parts"].iloc[0] == 1 else 1)
    return pd.DataFrame({"host": group["host"].iloc[0], "part": group["part"].iloc[0],
                         "run": runs[start[place[first[enough]]]], "pages": on_pages[enough]})


def own_runs(group: pd.DataFrame, common: pd.DataFrame) -> pd.DataFrame:
    """The pages of one part of a host, without the tokens that the host's ``common`` runs cover
    outside their articles."""
    tokens, runs, page, start = token_stream(group)
    start = start[np.isin(runs[start], common["run"].to_numpy(np.int64))]
    covered, first, texts = np.zeros(len(tokens), dtype=bool), np.searchsorted(page, np.arange(len(group))), []
    for k in range(RUN):
        covered[start + k] = True
    for at, marked, blocks in zip(first, group["marked"], group["blocks"]):
        kept = []
        for mark, block in zip(marked, blocks):
            size = block.count(" ") + 1
            if not mark and covered[at:at + size].any():
                block = " ".join(t for t, drop in zip(block.split(" "), covered[at:at + size]) if not drop)
            at += size
            if block:
                kept.append(block)
        texts.append("\n".join(kept))
    return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": texts})


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``."""
    rows = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").alias("url"),
                        host_of(F.col(f"`{url}`")).alias("host"), F.col(f"`{html}`").alias("html"))
    # At most one host in PART_PAGES pages has several parts.
    large = rows.groupBy("host").agg(F.ceil(F.count("*") / PART_PAGES).alias("parts")).where("parts > 1")
    found = rows.join(F.broadcast(large), "host", "left").select(
        "page_id", "url", "host", F.coalesce("parts", F.lit(1)).alias("parts"), "html").mapInPandas(
        extract, "page_id long, url string, host string, parts long, marked array<boolean>, blocks array<string>, others string")
    # Both passes over the parts read the same columns, so Spark shuffles the pages once.
    dealt = found.withColumn("part", F.pmod(F.xxhash64("blocks", "others"), "parts")).groupBy("host", "part")
    runs = dealt.applyInPandas(count_runs, "host string, part long, run long, pages long")
    common = runs.withColumn("pages", F.sum("pages").over(Window.partitionBy("host", "run"))).where(F.col("pages") >= MIN_PAGES)
    return dealt.cogroup(common.select("host", "part", "run").groupBy("host", "part")).applyInPandas(
        own_runs, "page_id long, url string, text string")
