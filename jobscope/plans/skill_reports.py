"""Skill, benefit and posting-industry reports.

Skill codes compare after trimming and upper-casing (``skill_codes``).  Pair
counts never join postings with themselves: each posting's distinct codes are
gathered into one sorted set, identical sets are counted together, and pairs are
expanded once per distinct set with its count as a weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import skill_code
from jobscope.operators.clean import with_typed_duckdb
from jobscope.operators.graph import connected_components


def skill_codes(skills: DataFrame) -> DataFrame:
    """Distinct (job_id, skill_abr) with normalised codes; NULL ids and codes left out."""
    return (skills.select("job_id", skill_code("skill_abr").alias("skill_abr"))
            .where(F.col("job_id").isNotNull() & F.col("skill_abr").isNotNull())
            .distinct())


def postings_per_skill(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Per code: distinct known postings asking for it, and all rows naming it."""
    rows = skills.select("job_id", skill_code("skill_abr").alias("skill_abr")).where(
        F.col("skill_abr").isNotNull())
    known_ids = postings.select("job_id").where(F.col("job_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True))
    flagged = rows.join(known_ids, "job_id", "left")
    return flagged.groupBy("skill_abr").agg(
        F.count_distinct(F.when(F.col("_known"), F.col("job_id"))).alias("postings"),
        F.count(F.lit(1)).alias("skill_rows"),
    )


def _skill_sets(skills: DataFrame) -> DataFrame:
    """(codes, jobs): each distinct sorted set of codes and how many job ids have it."""
    per_job = skill_codes(skills).groupBy("job_id").agg(
        F.array_sort(F.collect_set("skill_abr")).alias("codes"))
    return per_job.groupBy("codes").agg(F.count(F.lit(1)).alias("jobs"))


def skill_pairs(skills: DataFrame) -> DataFrame:
    """Distinct postings per unordered pair of different codes (skill_a < skill_b)."""
    sets = _skill_sets(skills)
    pairs = sets.select(
        "jobs",
        F.explode(F.flatten(F.transform(
            F.col("codes"),
            lambda a, i: F.transform(F.slice(F.col("codes"), i + 2, F.size(F.col("codes"))),
                                     lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b"))),
        ))).alias("p"),
    )
    return pairs.groupBy(F.col("p.skill_a").alias("skill_a"), F.col("p.skill_b").alias("skill_b")).agg(
        F.sum("jobs").cast("bigint").alias("postings"))


def _code_postings(skills: DataFrame) -> DataFrame:
    return skill_codes(skills).groupBy("skill_abr").agg(F.count(F.lit(1)).alias("postings"))


def _jobs_with_codes(skills: DataFrame) -> int:
    return skill_codes(skills).select("job_id").distinct().count()


def skill_association_rules(skills: DataFrame, min_support: float = 0.005,
                            min_confidence: float = 0.1) -> DataFrame:
    """Rules A -> B over postings: support, confidence and lift, both bounds inclusive."""
    n = _jobs_with_codes(skills)
    if n == 0:
        return skills.sparkSession.createDataFrame(
            [], "antecedent string, consequent string, support double, confidence double, lift double")
    pairs = skill_pairs(skills)
    both_ways = pairs.select(F.col("skill_a").alias("antecedent"), F.col("skill_b").alias("consequent"),
                             "postings").unionByName(
        pairs.select(F.col("skill_b").alias("antecedent"), F.col("skill_a").alias("consequent"),
                     "postings"))
    counts = _code_postings(skills)
    ante = counts.select(F.col("skill_abr").alias("antecedent"), F.col("postings").alias("n_a"))
    cons = counts.select(F.col("skill_abr").alias("consequent"), F.col("postings").alias("n_b"))
    rules = both_ways.join(ante, "antecedent").join(cons, "consequent")
    total = F.lit(float(n))
    support = F.col("postings") / total
    confidence = F.col("postings") / F.col("n_a")
    lift = confidence / (F.col("n_b") / total)
    return rules.select(
        "antecedent", "consequent",
        support.cast("double").alias("support"),
        confidence.cast("double").alias("confidence"),
        lift.cast("double").alias("lift"),
    ).where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))


def skill_communities(skills: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Connected components of codes linked by pairs asked for together by at least
    ``min_share`` of the postings that have codes; a component is named by its
    smallest code, and a code with no such link is a community of its own."""
    n = _jobs_with_codes(skills)
    pairs = skill_pairs(skills)
    edges = pairs.where(F.col("postings") >= F.lit(min_share * n)).select(
        F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"))
    nodes = skill_codes(skills).select(F.col("skill_abr").alias("id")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("community_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("skill_abr"), F.col("component").alias("community"), "community_size")


def benefit_prevalence(postings: DataFrame, benefits: DataFrame) -> DataFrame:
    """Per benefit type: distinct postings offering it, how many of those were inferred,
    and its share of all distinct postings."""
    total = postings.select(F.count_distinct("job_id")).first()[0]
    per_type = benefits.groupBy("type").agg(
        F.count_distinct("job_id").alias("postings"),
        F.count_distinct(F.when(F.col("inferred"), F.col("job_id"))).alias("inferred_postings"))
    share = F.col("postings") / F.lit(float(total)) if total else F.lit(None)
    return per_type.select("type", "postings", "inferred_postings", share.cast("double").alias("share"))


def job_industry_counts(postings: DataFrame, job_industries: DataFrame) -> DataFrame:
    """Per industry id of the posting itself: distinct postings, and those that are known."""
    known_ids = postings.select("job_id").where(F.col("job_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True))
    flagged = job_industries.select("job_id", "industry_id").join(known_ids, "job_id", "left")
    return flagged.groupBy("industry_id").agg(
        F.count_distinct("job_id").alias("postings"),
        F.count_distinct(F.when(F.col("_known"), F.col("job_id"))).alias("known_postings"))


# Reference SQL (DuckDB) over views named like the input tables ------------------

_CODES = """, codes AS (SELECT DISTINCT job_id, upper(trim(skill_abr)) AS skill_abr FROM sk
                WHERE job_id IS NOT NULL AND skill_abr IS NOT NULL)"""

POSTINGS_PER_SKILL_DUCKDB = with_typed_duckdb(jp="job_postings", sk="job_skills") + """
, known AS (SELECT DISTINCT job_id FROM jp)
SELECT upper(trim(skill_abr)) AS skill_abr,
       count(DISTINCT CASE WHEN sk.job_id IN (SELECT job_id FROM known) THEN sk.job_id END) AS postings,
       count(*) AS skill_rows
FROM sk WHERE skill_abr IS NOT NULL GROUP BY 1"""

SKILL_PAIRS_DUCKDB = with_typed_duckdb(sk="job_skills") + _CODES + """
SELECT a.skill_abr AS skill_a, b.skill_abr AS skill_b, count(DISTINCT a.job_id) AS postings
FROM codes a JOIN codes b ON a.job_id = b.job_id AND a.skill_abr < b.skill_abr
GROUP BY 1, 2"""

SKILL_ASSOCIATION_RULES_DUCKDB = with_typed_duckdb(sk="job_skills") + _CODES + """
, n AS (SELECT count(DISTINCT job_id) AS n FROM codes),
per AS (SELECT skill_abr, count(DISTINCT job_id) AS c FROM codes GROUP BY 1),
both_ AS (SELECT a.skill_abr AS antecedent, b.skill_abr AS consequent, count(DISTINCT a.job_id) AS c
          FROM codes a JOIN codes b ON a.job_id = b.job_id AND a.skill_abr <> b.skill_abr GROUP BY 1, 2),
r AS (SELECT antecedent, consequent, both_.c / n.n AS support, both_.c / pa.c AS confidence,
             (both_.c / pa.c) / (pb.c / n.n) AS lift
      FROM both_ JOIN per pa ON pa.skill_abr = antecedent JOIN per pb ON pb.skill_abr = consequent, n)
SELECT * FROM r WHERE support >= 0.005 AND confidence >= 0.1"""

BENEFIT_PREVALENCE_DUCKDB = with_typed_duckdb(jp="job_postings", b="benefits") + """
SELECT type, count(DISTINCT job_id) AS postings,
       count(DISTINCT CASE WHEN inferred THEN job_id END) AS inferred_postings,
       count(DISTINCT job_id) / (SELECT count(DISTINCT job_id) FROM jp) AS share
FROM b GROUP BY type"""

JOB_INDUSTRY_COUNTS_DUCKDB = with_typed_duckdb(jp="job_postings", ji="job_industries") + """
SELECT industry_id, count(DISTINCT job_id) AS postings,
       count(DISTINCT CASE WHEN job_id IN (SELECT job_id FROM jp) THEN job_id END) AS known_postings
FROM ji GROUP BY industry_id"""
