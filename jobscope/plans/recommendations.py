"""Recommendations: for every posting, the other postings that read most like it.

Postings are compared by the words they share, rare words weighing more.  Comparing all
pairs would grow with the square of the table.  Instead the postings are sorted several times,
each time by another choice of their weighty words, so that similar ones tend to stand close
together; every posting is then compared with those around it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from jobscope.operators.ranking import top_k_per_group
from jobscope.operators.text import word_text
from jobscope.sources.store import materialize

ROWS_PER_TASK = 20_000


def posting_words(postings: DataFrame) -> DataFrame:
    """Per job id the distinct ``words`` of its titles and descriptions."""
    words = F.array_distinct(F.split(word_text(F.concat_ws(" ", "title", "description")), " "))
    return (postings.where("job_id IS NOT NULL").select("job_id", F.array_join(words, " ").alias("text"))
            .groupBy("job_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
            .select("job_id", F.array_remove(F.array_distinct(F.split("text", " ")), "").alias("words")))


def numbered_words(sets: DataFrame, total: int) -> DataFrame:
    """All words but those of every posting as (word, found_in, number), numbered from 0 by falling
    number of postings they are found in."""
    counts = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("found_in"))
    ranked = counts.where(F.col("found_in") < total).orderBy(F.desc("found_in"), "word")
    return ranked.rdd.zipWithIndex().map(lambda r: (*r[0], r[1])).toDF("word string, found_in long, number int")


def word_numbers(sets: DataFrame, vocabulary: DataFrame, common: int) -> DataFrame:
    """The word sets with numbers for words, ascending; postings without a numbered word are left out.

    Tasks look up the ``common`` most frequent words in a dictionary of that size; only rarer words are
    joined, so neither a long vocabulary nor a frequent word weighs on one task."""
    known = {r.word: r.number for r in vocabulary.where(F.col("number") < common).collect()}

    @pandas_udf("array<int>")
    def look_up(words: pd.Series) -> pd.Series:
        return words.map(lambda held: [known[w] for w in held if w in known])

    numbers = sets.select("job_id", look_up("words").alias("numbers"))
    rare = vocabulary.where(F.col("number") >= common)
    if not rare.isEmpty():
        frequent = F.broadcast(vocabulary.where(F.col("number") < common).select("word"))
        rest = sets.select("job_id", F.explode("words").alias("word")).join(frequent, "word", "left_anti").join(rare, "word")
        numbers = (numbers.union(rest.select("job_id", F.array("number"))).groupBy("job_id")
                   .agg(F.flatten(F.collect_list("numbers")).alias("numbers")))
    return numbers.where(F.size("numbers") > 0).select("job_id", F.array_sort("numbers").alias("numbers"))


def word_weights(vocabulary: DataFrame, total: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function from word numbers to weights; a word found in d of N postings weighs ln(N / d).

    Words are numbered by frequency, so the first number of each frequency tells all weights.  There
    are few frequencies: their number grows with the square root of the text at most."""
    steps = vocabulary.groupBy("found_in").agg(F.min("number").alias("first")).orderBy("first").collect()
    first = np.array([r["first"] for r in steps], dtype=np.int64)
    weight = np.log(total / np.array([r.found_in for r in steps], dtype=np.float64))
    return lambda numbers: weight[np.searchsorted(first, numbers, side="right") - 1]


def leading_words(weights: Callable[[np.ndarray], np.ndarray], unshared: float, orders: int, depth: int = 3):
    """A function from a set of word numbers to its first ``depth`` words in each of several random orders.

    A word leads with a chance in proportion to its squared weight and in the same way in every set,
    so two sets start alike as often as they share weight.  Words of weight ``unshared`` never lead,
    as no other posting has them; -1 stands for a missing word."""

    @pandas_udf("array<array<int>>")
    def lead(sets: pd.Series) -> pd.Series:
        lengths = sets.map(len).to_numpy()
        flat = np.concatenate(sets.to_list()).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        words, place = np.unique(flat, return_inverse=True)
        weight = weights(words)
        found = np.full((len(sets), orders, depth), -1, dtype=np.int32)
        for order in range(orders):
            with np.errstate(over="ignore"):
                mixed = (words.astype(np.uint64) + np.uint64(1 + (order << 32))) * np.uint64(0x9E3779B97F4A7C15)
                mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
                mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            chance = ((mixed >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
            turn = np.where(weight < unshared, -np.log(chance) / weight**2, np.inf)
            by_turn = np.argsort(turn, kind="stable")
            rank = np.empty(len(words), dtype=np.int64)
            rank[by_turn] = np.arange(len(words))
            usable = np.isfinite(turn).sum()
            left = rank[place]
            for level in range(depth):
                least = np.minimum.reduceat(left, starts)
                there = least < usable
                found[there, order, level] = words[by_turn[least[there]]]
                left = np.where(left == np.repeat(least, lengths), len(words), left)
        return pd.Series(found.tolist())

    return lead


def most_similar(job_ids: np.ndarray, sets: list[np.ndarray], weights: Callable[[np.ndarray], np.ndarray], k: int) -> pd.DataFrame:
    """For each of a few postings the ``k`` most similar others among them, by a product of matrices."""
    words, place = np.unique(np.concatenate(sets), return_inverse=True)
    table = np.zeros((len(sets), len(words)))
    table[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), place] = 1.0
    table *= weights(words)
    table /= np.sqrt((table**2).sum(axis=1))[:, None]
    similar = table @ table.T
    np.fill_diagonal(similar, 0.0)
    k = min(k, len(sets))
    best = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    found = pd.DataFrame({"job_id": np.repeat(job_ids, k), "related_job_id": job_ids[best.ravel()],
                          "similarity": np.take_along_axis(similar, best, axis=1).ravel()})
    return found[found.similarity > 0]


def related_postings(postings: DataFrame, k: int = 5, orders: int = 6, compared: int = 512, common: int = 100_000) -> DataFrame:
    """At most ``k`` other postings per job id with the highest cosine similarity of words.

    A word found in d of N postings weighs ln(N / d).  The postings are sorted in ``orders`` ways by
    their leading words and, in each, compared by all words in runs of up to ``compared``
    neighbours.  So every similarity is the true one; a posting may miss some of its best five.
    A posting's words move once per order, and its work stays the same as the table grows.

    A posting with several rows counts once with all their words; rows without a job id and
    postings that share no weighty word with another one have no result."""
    words = materialize(posting_words(postings), "posting-words")
    total = words.count()
    vocabulary = materialize(numbered_words(words, total), "posting-vocabulary")
    sets = materialize(word_numbers(words, vocabulary, common), "posting-word-numbers")
    weights = word_weights(vocabulary, total)
    lead = leading_words(weights, np.log(total) if total else 0.0, orders)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in np.array_split(np.arange(len(batch)), -(-len(batch) // compared)):
                run = batch.iloc[rows].drop_duplicates("job_id")  # a run may reach into the next order
                yield most_similar(run.job_id.to_numpy(), run.numbers.to_list(), weights, k)

    place = ["order", "leading", "job_id"]
    found = (sets.select("job_id", "numbers", F.posexplode(lead("numbers")).alias("order", "leading"))
             .repartitionByRange(-(-total * orders // ROWS_PER_TASK) or 1, *place).sortWithinPartitions(*place)
             .select("job_id", "numbers").mapInPandas(compare, "job_id long, related_job_id long, similarity double"))
    # Pairs and ranks are both per job id, so one shuffle by it serves the two.
    pairs = found.repartition("job_id").groupBy("job_id", "related_job_id").agg(F.max("similarity").alias("similarity"))
    best = top_k_per_group(pairs, ["job_id"], [F.desc("similarity"), F.col("related_job_id")], k)
    return best.select("job_id", "related_job_id", "similarity")
