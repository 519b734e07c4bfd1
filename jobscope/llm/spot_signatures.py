"""Fingerprint texts by what follows their most common words.

A spot signature is a common word and the chain of content words that comes next; common
words inside the chain are skipped.  Running text is full of such spots, while menus, lists
and tables have few, so texts are told apart by their prose.  The start of a text counts as
a spot too.  A text without any content word has one signature, its own hash.

The fingerprint of a text is the set of its signatures in ascending order.  Two texts are as
alike as their sets (Jaccard).  Sets whose sizes alone rule out a wanted likeness are never
compared: ``similar_texts`` deals them into partitions by size, so that texts at least
``least`` alike are in the same or in neighbouring ones, and looks inside these only at
texts that share one of their rarest signatures.

Letters compare without case, and whatever is not a letter or digit separates words.  A
missing text counts as empty.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAIN = 3
LEAST = 0.8

#: Articles, prepositions, conjunctions and the like in English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from "
    "der die und den von zu das sich mit des auf für ist im nicht dem ein eine "
    "de la le et les en un du une que est pour par dans avec qui pas sur au "
    "el y los las se del por con no una su para es al lo").split()

#: Anything but letters and digits, in lower-cased text.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"



def any_of(words: set[str]) -> str:
    """A pattern for the words that compares letter by letter, so most words fail at their first one."""
    firsts = sorted({w[0] for w in words if w})
    rest = [first + any_of({w[1:] for w in words if w[:1] == first}) for first in firsts]
    return f"(?:{'|'.join(rest)}){'?' if '' in words else ''}" if rest else ""


# Texts are rewritten so that content words begin with a mark and common words end with one.
WORD_STARTS = f"{GAP}++(?:({any_of(set(COMMON_WORDS))})(?={GAP}))?"
COMMON, CONTENT = "[^ \x01]++\x01", " \x01[^ ]++"
SPOT = f"(?<= )(?=({COMMON}{CONTENT}(?:(?: {COMMON})*+{CONTENT}){{0,{CHAIN - 1}}}+)){COMMON}"


def short_hash(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 32)


def signatures(text: Column) -> Column:
    """The spot signatures of a text, as an ascending array of distinct numbers."""
    plain = F.coalesce(text, F.lit(""))
    marked = F.concat(F.lit(" ^\x01"), F.regexp_replace(F.concat(F.lit(" "), F.lower(plain), F.lit(" ")), WORD_STARTS, " $1\x01"))
    spots = F.regexp_extract_all(marked, F.lit(SPOT), F.lit(1))
    chains = F.transform(spots, lambda spot: short_hash(F.regexp_replace(spot, f" {COMMON}", "")))
    # The one-element array lets the patterns run once, though their result is used twice.
    return F.transform(F.array(chains), lambda found: F.when(F.size(found) > 0, F.sort_array(F.array_distinct(found))).otherwise(
        F.array(short_hash(plain))))[0]


def as_text(signs: Column) -> Column:
    """Signatures as one line of hexadecimal numbers."""
    return F.array_join(F.transform(signs, F.hex), " ")


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """The share of two texts' signatures that both have; 0 where the sizes rule out ``least``."""
    small, large = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    return F.when(small < least * large, F.lit(0.0)).otherwise(shared / (small + large - shared))


def size_class(signs: Column, least: float) -> Column:
    """The partition of a set by its size: sets at least ``least`` alike are at most one apart."""
    return F.floor(F.log(F.size(signs)) / math.log(1 / least) + 1e-9)


def similar_texts(wanted: DataFrame, docs: DataFrame, least: float = LEAST) -> DataFrame:
    """(``wanted_id``, ``id``, ``likeness``) for every text in ``docs`` at least ``least`` like one in
    ``wanted``; both have the columns ``id`` and ``text``.

    Two such sets share one of the rarest signatures of each, as the others are too few.  Equal
    sets are compared once, however many texts have them."""
    def sets(texts: DataFrame) -> DataFrame:
        return texts.select("id", signatures(F.col("text")).alias("signs"))

    ours, theirs = sets(wanted), sets(docs)
    known = theirs.select("signs").distinct()
    held = known.select(F.explode("signs").alias("sign")).groupBy("sign").agg(F.count("*").alias("texts"))

    def rarest(found: DataFrame) -> DataFrame:
        spread = found.select("signs", F.explode("signs").alias("sign")).join(held, "sign", "left")
        ordered = spread.groupBy("signs").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "sign"))).alias("by_rarity"))
        few = F.size("signs") - F.ceil(F.size("signs") * least - 1e-9).cast("int") + 1
        return ordered.select("signs", size_class(F.col("signs"), least).alias("part"), F.explode(F.slice("by_rarity", 1, few)).alias("rare")).select(
            "signs", "part", "rare.sign")

    near = rarest(ours.select("signs").distinct()).select(
        F.col("signs").alias("wanted_signs"), "sign", F.explode(F.array(*[F.col("part") + k for k in (-1, 0, 1)])).alias("part"))
    pairs = near.join(rarest(known), ["part", "sign"]).select("wanted_signs", "signs").distinct()
    alike = pairs.withColumn("likeness", likeness(F.col("wanted_signs"), F.col("signs"), least)).where(F.col("likeness") >= least)
    return alike.join(ours.select(F.col("id").alias("wanted_id"), F.col("signs").alias("wanted_signs")), "wanted_signs").join(
        theirs, "signs").select("wanted_id", "id", "likeness")
