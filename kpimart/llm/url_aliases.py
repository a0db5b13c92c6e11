"""Allow and block decisions for URLs, shared by all aliases of a page.

Rules name a host with its subdomains and the start of a path. Redirects and
canonical links say that two URLs are one page; the connected components of
those links are groups of aliases. A URL without a rule of its own is blocked
where its group holds a blocked URL and no allowed one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpimart.llm.components import connected_components

Rule = tuple[str, str, str]  # host, start of the path, "allow" or "block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
CANONICAL = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
# Query parameters that say where a visitor came from, not what the page shows.
_TRACKING = r"(?<=[?&])(?:utm_\w+|ref|fbclid|gclid)=[^&]*(?:&|$)"


def host(url: Column) -> Column:
    """From the first `://` up to a slash, question mark or hash; ASCII capitals lowered; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def address(url: Column) -> Column:
    """What stays equal where servers commonly redirect: no scheme, `www.`, fragment, tracking, or closing slash."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "[?&]$", "")
    place = F.regexp_replace(path(url), r"(?:/index)?(?:\.html?)?/*$", "")
    return F.when(host(url) != "", F.concat(F.regexp_replace(host(url), r"^www\.", ""), place, query))


def own_rule(url_host: Column, url_path: Column, rules: Sequence[Rule]) -> Column:
    """The struct (rule, verdict) of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((url_host == name) | url_host.endswith("." + name)) & url_path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) for every canonical link and redirect that a page's HTML declares."""
    found = pages.select("url", F.explode(F.array(
        F.regexp_extract(F.regexp_extract("html", CANONICAL, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(F.regexp_extract("html", REFRESH, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))).alias("to"))
    to, url = F.replace("to", F.lit("&amp;"), F.lit("&")), F.col("url")
    origin = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*", 0)
    folder = F.concat(origin, F.regexp_extract(path(url), "^.*/", 0))
    target = (F.when(to.rlike(r"^[A-Za-z][\w+.-]*://"), to).when(to.startswith("//"), F.concat(F.lit("http:"), to))
              .when(to.startswith("/"), F.concat(origin, to)).otherwise(F.concat(F.when(folder == origin, F.concat(origin, F.lit("/"))).otherwise(folder), to)))
    return found.where("url is not null and to != ''").select("url", target.alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, rule and verdict for every page.

    pages: columns page_id and url. links: columns url and target, which name
    one page. Others are ignored. The longest fitting rule decides; `rule` is
    null where none fits, and the aliases decide. Any allowed alias outranks
    blocked ones, and without either the verdict is allow.

    Null and malformed URLs have an empty host and path and no aliases. Equal
    rows get equal verdicts; an empty table gives no rows.
    """
    def ruled(urls: DataFrame, *more: str) -> DataFrame:
        parts = urls.select(*more, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address(F.col("url")).alias("address"))
        return parts.withColumn("own", own_rule(F.col("host"), F.col("path"), rules))

    judged = ruled(pages.select("page_id", F.col("url").cast("string").alias("url")), "page_id")
    ends = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    groups = connected_components(ends, "a", "b")
    urls = judged.select("address", "own").union(ruled(links.select(F.col("target").alias("url"))).select("address", "own"))
    decided = urls.where("address is not null and own is not null").select("address", "own.verdict").distinct()
    grouped = decided.join(groups.withColumnRenamed("node", "address"), "address", "left")
    blocked = grouped.groupBy(F.coalesce("component", "address").alias("component")).agg(
        F.max((F.col("verdict") == "allow").cast("int")).alias("allowed")).where("allowed = 0")
    # Every address of a blocked group, and blocked addresses that no link mentions.
    aliases = blocked.join(groups, "component", "left").select(F.coalesce("node", "component").alias("address")).distinct()
    marked = judged.join(aliases.withColumn("alias_blocked", F.lit(True)), "address", "left")
    return marked.select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(F.col("alias_blocked"), "block"), F.lit("allow")).alias("verdict"))
