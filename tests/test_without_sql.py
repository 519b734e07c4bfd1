"""Queries whose results SQL cannot state exactly, checked against brute force in Python."""

import itertools
import random
import re
import unicodedata
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobscope import datasets as ds, jobs
from jobscope.operators.clean import clean_csv_dataset
from jobscope.plans import posting_reports
from jobscope.plans.pay_reports import yearly_pay
from jobscope.plans.table_checks import table_changes
from jobscope.sources.inputs import typed
from conftest import data_dir


def posting_rows(spark, rows):
    cols = ds.JOB_POSTINGS.columns
    full = []
    for job_id, company, title, description in rows:
        values = dict.fromkeys(cols)
        values.update(job_id=job_id, company_name=company, title=title, description=description)
        full.append(tuple(values[c] for c in cols))
    raw = spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))
    return clean_csv_dataset(raw, ds.JOB_POSTINGS)


def shingle_set(text):
    words = [w.lower() for w in re.split(r"[^\w]|_", text) if w]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def brute_near_pairs(rows, threshold=0.8):
    by_id = defaultdict(list)
    for job_id, _, _, text in rows:
        if job_id is not None and text is not None:
            by_id[int(job_id)].append(shingle_set(text))
    best = {}
    for a, b in itertools.combinations(sorted(by_id), 2):
        for x in by_id[a]:
            for y in by_id[b]:
                if x and y:
                    sim = len(x & y) / len(x | y)
                    if sim >= threshold:
                        best[(a, b)] = max(best.get((a, b), 0), sim)
    return best


BASE = ("Help us analyze reporting pipelines for many customers across the county while you "
        "support field installations and review client accounts every single week")


def test_approx_top_titles_against_exact_counts(spark):
    postings = typed(spark, data_dir("sf0.01"), "job_postings")
    n = postings.count()
    exact = {r[0]: r[1] for r in postings.where(F.col("title").isNotNull()).groupBy("title").count().collect()}
    got = {r[0]: r[1] for r in posting_reports.approx_top_titles(postings).collect()}
    for title, count in exact.items():
        if count >= 0.011 * n:
            assert title in got
        if count < 0.009 * n:
            assert title not in got
    for title, estimate in got.items():
        assert abs(estimate - exact[title]) <= 0.001 * n


def pairs_by_industry(spark, folder, column):
    df = jobs.postings_with_industry(spark, folder).where(F.col(column).isNotNull()) \
        if column else jobs.postings_with_industry(spark, folder)
    groups = defaultdict(list)
    for r in df.select("industry", column or "company_id").collect():
        groups[r[0]].append(r[1])
    return groups


def test_approx_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    groups = pairs_by_industry(spark, folder, "med_salary")
    for r in jobs.approx_salary_quantiles_by_industry(spark, folder).collect():
        values = sorted(groups[r["industry"]])
        assert r["n"] == len(values)
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * len(values)) for p in positions) <= 0.01 * len(values) + 1


def test_approx_distinct_companies_within_five_percent(spark):
    folder = data_dir("sf0.01")
    groups = pairs_by_industry(spark, folder, None)
    for r in jobs.approx_distinct_companies_by_industry(spark, folder).collect():
        exact = len(set(groups[r["industry"]]))
        assert abs(r["companies_estimate"] - exact) <= 0.05 * exact
        assert r["nb_offres"] == len(groups[r["industry"]])


def test_sample_sizes_membership_and_repeatability(spark):
    folder = data_dir("sf0.01")
    pairs = Counter((r[0], r[1], r[2]) for r in jobs.postings_with_industry(spark, folder)
                    .select("industry", "job_id", "title").collect())
    sizes = Counter(k[0] for k in pairs.elements())
    first = [tuple(r) for r in jobs.sample_postings_by_industry(spark, folder, seed=5).collect()]
    again = [tuple(r) for r in jobs.sample_postings_by_industry(spark, folder, seed=5).collect()]
    assert Counter(first) == Counter(again)
    drawn = Counter(first)
    assert all(drawn[k] <= pairs[k] for k in drawn)
    per_industry = Counter(r[0] for r in first)
    assert per_industry == Counter({k: min(100, v) for k, v in sizes.items()})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_title_variants_against_python(spark, scale):
    folder = data_dir(scale)
    rows = typed(spark, folder, "job_postings").select("job_id", "title").collect()
    forms = defaultdict(lambda: [set(), set(), 0])
    for job_id, title in rows:
        if title is None:
            continue
        form = " ".join(unicodedata.normalize("NFKC", title).split()).lower()
        if form:
            forms[form][0].add(title)
            forms[form][1].add(job_id)
            forms[form][2] += 1
    expected = {k: (len(v[0]), len(v[1]), v[2]) for k, v in forms.items()}
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.title_variants(spark, folder).collect()}
    assert got == expected


def test_skill_communities_against_union_find(spark):
    folder = data_dir("sf0.01")
    codes = {(r[0], r[1].strip().upper()) for r in typed(spark, folder, "job_skills").collect()
             if r[0] is not None and r[1] is not None}
    by_job = defaultdict(set)
    for job, code in codes:
        by_job[job].add(code)
    pair_counts = Counter(p for s in by_job.values() for p in itertools.combinations(sorted(s), 2))
    parent = {c: c for _, c in codes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), n in pair_counts.items():
        if n >= 0.01 * len(by_job):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    expected = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r[0]: (r[1], r[2]) for r in jobs.skill_communities(spark, folder).collect()}
    assert got == expected


def test_latest_versions_account_for_every_row(spark):
    folder = data_dir("odd")
    latest = jobs.latest_posting_versions(spark, folder)
    assert latest.agg(F.sum("versions")).first()[0] == typed(spark, folder, "job_postings").count()
    assert latest.count() == latest.select("job_id").distinct().count()


def test_company_profiles_shape(spark):
    folder = data_dir("odd")
    profiles = jobs.company_profiles(spark, folder).collect()
    ids = [r["company_id"] for r in profiles]
    assert len(ids) == len(set(ids)) and None not in ids
    assert all(r["industries"] == sorted(set(r["industries"])) for r in profiles)
    assert sum(r["nb_offres"] for r in profiles) <= typed(spark, folder, "job_postings").count()


def test_weighted_median_matches_python_on_ties_and_a_large_group(spark):
    import random
    import statistics

    from jobscope.operators.ranking import weighted_median

    rng = random.Random(3)
    rows = []
    for group, values in (("big", 3000), ("small", 3), (None, 40), ("one", 1)):
        for v in range(values):
            rows.append((group, float(rng.choice([1, 2, 2, 3, 50, 50, 50, 1000]) + (v % 17)),
                         rng.randint(1, 4)))
    agg = Counter()
    for g, v, w in rows:
        agg[(g, v)] += w
    df = spark.createDataFrame([(g, v, w) for (g, v), w in agg.items()], "g string, v double, w bigint")
    got = {r["g"]: (r["n"], r["median"]) for r in weighted_median(df, ["g"], "v", "w", buckets=16).collect()}
    expected = {}
    for g in {g for g, _, _ in rows}:
        expanded = [v for (gg, v), w in agg.items() if gg == g for _ in range(w)]
        expected[g] = (len(expanded), statistics.median(expanded))
    assert got == expected


def test_salary_quartiles_match_sorted_pays(spark, sf001):
    rows = typed(spark, sf001, "job_postings").select(
        posting_reports.state_of_location().alias("state"), "title", "currency", yearly_pay().alias("pay")).collect()
    pays = defaultdict(list)
    for r in rows:
        form = " ".join(unicodedata.normalize("NFKC", r.title or "").split()).lower()
        if form and r.pay is not None:
            pays[r.state, form, r.currency].append(r.pay)
    found = jobs.salary_by_state_and_title(spark, sf001).collect()
    assert len(found) == len(pays) > 100
    for r in found:
        held = sorted(pays[r.state, r.title, r.currency])
        assert r.n == len(held)
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            low, part = divmod(q * (len(held) - 1), 1)
            after = held[min(int(low) + 1, len(held) - 1)]
            assert value == pytest.approx(held[int(low)] + part * (after - held[int(low)]))


def test_changes_between_versions_swap_with_them(spark):
    schema = "job_id long, title string, pay double"
    old = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (2, "b", None), (3, "c", 1.0), (3, "d", 2.0), (4, "x", 1.0)], schema)
    new = spark.createDataFrame([(1, "a", 1.0), (2, "b", 5.0), (3, "c", 2.0), (3, "d", 1.0), (5, None, None)], schema)
    found = {r.job_id: (r.change, r.changed_columns) for r in table_changes(old, new).collect()}
    assert found == {1: ("unchanged", []), 2: ("changed", ["pay"]), 3: ("changed", []), 4: ("removed", []), 5: ("added", [])}
    swapped = {r.job_id: (r.change, r.changed_columns) for r in table_changes(new, old).collect()}
    assert swapped == found | {4: ("added", []), 5: ("removed", [])}
