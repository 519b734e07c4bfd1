"""URL allow and block rules, carried over to the aliases of a page.

A rule names a host and the beginning of a path and fits that host and its subdomains;
of several fitting rules the longest decides.  A url without a fitting rule is judged by
its aliases: urls joined by redirects or canonical links form connected components, and
a component with a blocked url blocks its other members, unless one of them is
explicitly allowed.  Urls that nothing speaks against are allowed.

A missing url, or one without ``://``, has an empty host and path, fits no rule and is
allowed.  Repeated rows get the same verdict each.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobscope.llm.license_scan import CAPITALS
from jobscope.operators.graph import connected_components

TRACKING = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*(?:&|$)"
CANONICAL = (r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)")
BASE = r"(?is)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = (r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>;]+)")


@dataclass(frozen=True)
class Rule:
    verdict: str  # allow or block
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1),
                                  CAPITALS, CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null.  A rule's path begins with a
    slash, so a url without any path fits none."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def normal_url(url: Column) -> Column:
    """One spelling for urls that always lead to the same page: no scheme, fragment,
    tracking parameters or closing slash."""
    tail = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)?", 1), TRACKING, ""), r"[?&]$", "")
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), tail)


@F.udf(StringType(), useArrow=False)
def resolved(page: str, base: str, target: str) -> str | None:
    """The whole url of a link on a page, whose markup may name another base for its links."""
    try:
        return urljoin(urljoin(page, base), target)
    except ValueError:  # not a url
        return None


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(``src``, ``dst``) urls: each page's canonical link and its redirect.  Relative targets
    are resolved against the page's own url; targets that are no address are left out."""
    page, markup = F.col(f"`{url}`"), F.col(f"`{html}`")
    target = F.explode(F.array(F.regexp_extract(markup, CANONICAL, 1), F.regexp_extract(markup, REFRESH, 1)))
    links = pages.select(page.alias("src"), F.regexp_extract(markup, BASE, 1).alias("base"), target.alias("dst")).where(
        "dst != '' AND src IS NOT NULL")
    base, dst = (F.replace(c, F.lit("&amp;"), F.lit("&")) for c in ("base", "dst"))
    return links.select("src", resolved("src", base, dst).alias("dst")).where(F.col("dst").contains("://"))


def alias_verdicts(links: DataFrame, urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """(``node``, ``alias_verdict``) for every linked url whose component holds a rule's verdict.

    Rules are tried on the urls as they are written, in ``links`` and in the column ``url`` of
    ``urls``; their normal forms, which lack the closing slash, only tell which are the same."""
    edges = links.select(normal_url(F.col("src")).alias("src"), normal_url(F.col("dst")).alias("dst")).where("src != '' AND dst != ''")
    parts = connected_components(edges.select(F.col("src").alias("id")), edges)
    written = links.select(F.explode(F.array("src", "dst")).alias("url")).unionByName(urls.select("url"))
    address = F.col("url")
    path = F.when(path_of(address) == "", "/").otherwise(path_of(address))  # a bare host leads to its root
    ruled = written.select(normal_url(address).alias("id"), fitting_rule(host_of(address), path, rules)["verdict"].alias(
        "verdict")).where("verdict IS NOT NULL").groupBy("id").agg(F.min("verdict").alias("verdict"))
    decided = parts.join(ruled, "id").groupBy("component").agg(F.min("verdict").alias("alias_verdict"))  # allow sorts before block
    return parts.join(decided, "component").select(F.col("id").alias("node"), "alias_verdict")


def judge_urls(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None,
               url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` without its markup column, plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``redirects`` may add known redirects as (``src``, ``dst``) urls.  Columns that already
    have one of the new names are replaced."""
    links = page_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select("src", "dst"))
    address = F.col(f"`{url}`")
    new = ("host", "path", "rule", "verdict")
    rest = [F.col(f"`{c}`") for c in pages.columns if c not in (*new, html)]
    judged = pages.select(*rest, host_of(address).alias("host"), path_of(address).alias("path"),
                          normal_url(address).alias("_node"))
    judged = judged.withColumn("_found", fitting_rule(F.col("host"), F.col("path"), rules))
    known = judged.join(alias_verdicts(links, pages.select(address.alias("url")), rules).withColumnRenamed("node", "_node"), "_node", "left")
    return known.select(*rest, "host", "path", F.col("_found.rule").alias("rule"),
                        F.coalesce("_found.verdict", "alias_verdict", F.lit("allow")).alias("verdict"))
