"""Prefix trie, collocations and spot signatures on small invented rows, against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobscope.llm import collocations, prefix_trie, spot_signatures

TURNS = "conv_id long, turn long, role string, text string, path string"


def plain_trie(conversations):
    """Every node of the trie, as the operator describes it."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        if node:
            above = node[:-1]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        yield (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node],
               saved[node], hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("burst_turns", [1, 12, 1 << 18])
def test_trie_of_branching_conversations(spark, burst_turns):
    pick = random.Random(7)
    talks = {c: tuple((pick.choice("ua"), pick.choice(["", "héllo", "b" * 9])) for _ in range(pick.randint(0, 5))) for c in range(60)}
    opening = tuple(("u", f"turn {i}") for i in range(30))  # invented turns, as all here
    talks |= {c: opening + ((("a", "end"),) if c % 2 else ()) for c in range(60, 80)}
    talks[80] = (("", ""),)
    rows = [(c, i, r, t, "other") for c, turns in talks.items() for i, (r, t) in enumerate(turns) if c != 80]
    rows += [(80, None, None, None, None), (None, 1, "u", "no conversation", None)]
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie.trie_nodes(spark.createDataFrame(rows, TURNS), ids, burst_turns).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_trie(talks), key=str)


def test_trie_of_nothing(spark):
    assert prefix_trie.trie_nodes(spark.createDataFrame([], TURNS)).count() == 0


def plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, held in counts.items():
        often = {p: a for p, a in held.items() if a >= least and len(p) > 1}
        inside = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * held[part]}
        ranked = []
        for phrase, a in often.items():
            if phrase not in inside:
                cuts = [(held[phrase[:k]], held[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase, -a, left, right, total[lang], -score


@pytest.mark.parametrize("chunk_words", [50, 1 << 21])
def test_collocations_match_plain_counts(spark, monkeypatch, chunk_words):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(collocations, "BUCKET_WORDS", chunk_words)
    pick = random.Random(3)
    texts = ["".join(pick.choice(["New york", "city", "the", "a", "Été", "x"]) + pick.choice(["  ", "\t", " ", ", ", "\n", " "])
                     for _ in range(pick.randint(0, 90))) for _ in range(60)]
    rows = [(t, pick.choice(["en", "fr", None])) for t in texts] + [(None, "en"), ("", "de"), ("...", None), (texts[0], "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("other"))
    found = collocations.collocations(docs, least=5, top=12)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(rows, 5, 12))
    assert collocations.collocations(docs.limit(0)).count() == 0


def plain_signatures(text):
    common = {"^", *spot_signatures.COMMON_WORDS}
    words = ["^", *re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())]
    spots = {(w, *[x for x in words[i + 1:] if x not in common][:3]) for i, w in enumerate(words[:-1])
             if w in common and words[i + 1] not in common}
    return spots or {text or ""}


def test_spot_signatures_find_similar_texts(spark):
    pick = random.Random(5)
    content = ["river", "glass", "Über", "tree", "song", "stone", "x9"]

    def prose(n):
        return " ".join(pick.choice(content + ["the", "of", "für", "a"]) for _ in range(n))

    texts = [prose(n) for n in (1, 5, 40, 40, 90, 200)]
    texts += [texts[5] + ", the end", texts[4].upper(), "the of", "", None, "|||", texts[3] + " tree"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {(r.wanted_id, r.id): r.likeness for r in spot_signatures.similar_texts(docs, docs).collect()}
    sets = [plain_signatures(t) for t in texts]
    like = {(i, j): len(a & b) / len(a | b) for i, a in enumerate(sets) for j, b in enumerate(sets)}
    assert found == pytest.approx({pair: share for pair, share in like.items() if share >= 0.8})
    assert 1 > found[5, 6] >= 0.8
