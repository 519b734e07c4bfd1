"""Related postings against a comparison of all pairs."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobscope import jobs
from jobscope.plans.recommendations import related_postings
from jobscope.sources.inputs import typed


def all_similarities(rows) -> tuple[dict, np.ndarray]:
    """Position of every job id and the similarity of all pairs, by matrix product."""
    words = defaultdict(set)
    for r in rows:
        if r.job_id is not None:
            words[r.job_id].update(w.lower() for w in re.findall(r"[^\W_]+", f"{r.title or ''} {r.description or ''}"))
    found_in = Counter(w for held in words.values() for w in held)
    column = {w: i for i, w in enumerate(found_in)}
    weights = np.zeros((len(words), len(column)))
    for row, held in enumerate(words.values()):
        for w in held:
            weights[row, column[w]] = math.log(len(words) / found_in[w])
    lengths = np.sqrt((weights ** 2).sum(axis=1))
    weights /= np.where(lengths == 0, 1, lengths)[:, None]
    similar = weights @ weights.T
    np.fill_diagonal(similar, 0)
    return {job: i for i, job in enumerate(words)}, similar


def test_related_postings_are_true_and_nearly_the_best(spark, sf001):
    place, similar = all_similarities(typed(spark, sf001, "job_postings").select("job_id", "title", "description").collect())
    found = jobs.related_postings(spark, sf001).collect()
    assert len({(r.job_id, r.related_job_id) for r in found}) == len(found)
    assert max(Counter(r.job_id for r in found).values()) == 5
    for r in found:
        assert r.similarity == pytest.approx(similar[place[r.job_id], place[r.related_job_id]], abs=1e-9)
        assert r.job_id != r.related_job_id and r.similarity > 0
    best = np.sort(similar, axis=1)[:, -5:].sum()
    assert sum(r.similarity for r in found) >= 0.95 * best


def test_related_postings_of_odd_rows(spark):
    schema = "job_id long, title string, description string"
    rows = [(1, "Night nurse", "ward duty"), (1, "NIGHT nurse", None), (2, "nurse, night", "duty; ward"), (3, None, None),
            (4, "", "***"), (5, "Driver", "van"), (6, "driver", "lorry " * 5000), (None, "Driver", "van"), (7, "Cook", "alone")]
    found = {(r.job_id, r.related_job_id): r.similarity for r in related_postings(spark.createDataFrame(rows, schema)).collect()}
    assert found.keys() == {(1, 2), (2, 1), (5, 6), (6, 5)}
    assert found[1, 2] == pytest.approx(1)
    rare, shared = math.log(7) ** 2, math.log(7 / 2) ** 2
    assert found[5, 6] == pytest.approx(shared / (shared + rare))
    assert related_postings(spark.createDataFrame([], schema)).count() == 0


def test_many_copies_of_a_posting_recommend_each_other(spark):
    rows = [(i, "Clerk", "the same words in every copy") for i in range(300)] + [(i, f"Pilot {i}", "other words") for i in range(300, 400)]
    found = related_postings(spark.createDataFrame(rows, "job_id long, title string, description string")).where("job_id < 300").collect()
    assert Counter(r.job_id for r in found) == {i: 5 for i in range(300)}
    assert all(r.similarity == pytest.approx(1) for r in found)


def test_best_postings_are_found_among_many_that_share_each_word(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "", " ".join(f"w{w}" for w in rng.choice(60, 12, replace=False))) for i in range(3000)]
    table = spark.createDataFrame(rows, "job_id long, title string, description string")
    _, similar = all_similarities(table.collect())
    best = np.sort(similar, axis=1)[:, -5:].sum()
    assert sum(r.similarity for r in related_postings(table).collect()) >= 0.9 * best


def test_words_beyond_the_common_ones_count_alike(spark):
    rows = [(i, f"Clerk {i % 7}", f"office {i % 5} desk {i % 3} floor {i}") for i in range(60)] + [(99, None, "once"), (98, None, None)]
    table = spark.createDataFrame(rows, "job_id long, title string, description string")
    place, similar = all_similarities(table.collect())
    for common in (0, 4, 1000):
        found = related_postings(table, common=common).collect()
        assert len(found) == 300
        for r in found:
            assert r.similarity == pytest.approx(similar[place[r.job_id], place[r.related_job_id]], abs=1e-9)
        assert sum(r.similarity for r in found) == pytest.approx(np.sort(similar, axis=1)[:, -5:].sum())
