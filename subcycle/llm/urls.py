"""URL filtering by host and path rules, carried over to pages that redirects and canonical links make equal."""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .components import connected_components

RULES = "host string, path string, verdict string"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
COMMON_SHARE = 0.001
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """`pages` (with `host` and `path`) with `rule`: the struct (length, name, verdict) of the longest fitting rule.

    A rule fits its host and all subdomains, if the path starts with the rule's. Rules are joined to the
    distinct hosts by each host's parent domains, and come back to the pages as one short list per host. The lists
    of hosts with more than a thousandth of all pages, fewer than a thousand, are sent to all tasks, so that no
    task gets all pages of such a host. Of equal rules with both verdicts, allow wins. Null if none fits.
    """
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    counts = stored(pages.groupBy("host").agg(F.count("*").alias("_pages")), "hosts")
    hosts = counts.select("host", F.explode(domains).alias("_domain"))
    name = F.concat("_rule_host", "_rule_path")
    named = rules.select(F.col("host").alias("_rule_host"), F.col("path").alias("_rule_path"), "verdict")
    fitting = (hosts.join(named, F.col("_domain") == F.col("_rule_host")).groupBy("host")
               .agg(F.collect_list(F.struct(F.length(name).alias("length"), name.alias("name"),
                                            (F.col("verdict") == "allow").alias("allow"),
                                            F.col("_rule_path").alias("path"))).alias("_rules")))
    best = F.array_max(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["path"])))
    fitting = stored(fitting, "rules-by-host")
    total = counts.agg(F.sum("_pages")).first()[0] or 0
    common = counts.where(F.col("_pages") > total * COMMON_SHARE).select("host")
    often = pages.join(F.broadcast(common.join(fitting, "host", "left")), "host")
    rest = pages.join(F.broadcast(common), "host", "left_anti").join(fitting, "host", "left")
    return often.unionByName(rest).withColumn("rule", best).drop("_rules")


def resolve(page: str, target: str) -> str | None:
    """The address that a link on a page leads to; null if it is malformed or leads to no host."""
    try:
        address = urljoin(page, target)
    except ValueError:
        return None
    return address if re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", address) else None


def canonical_form(url: Column) -> Column:
    """An address without scheme, `www.` or `m.`, query, fragment, final slash and `.html`."""
    return F.concat(F.lit("canonical://"), F.regexp_replace(url_host(url), r"^(www|m)\.", ""),
                    F.regexp_replace(url_path(url), r"(\.html|/)$", ""))


def page_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Links `url, target` between addresses of the same page: canonical link tags and refreshes in the html,
    resolved against the page's address, and the canonical form of each page's and each target's address, to which
    sites redirect."""

    @F.pandas_udf("string")
    def resolved(addresses: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series([resolve(a, t) for a, t in zip(addresses, targets)], dtype=object)

    found = [F.regexp_extract(F.regexp_extract(html, CANONICAL_TAG, 0), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
             F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)]
    pages = pages.where(F.col(url).contains("://"))
    tags = pages.select(F.col(url).alias("url"), F.explode(F.array(*found)).alias("target")).where("target != ''") \
        .select("url", resolved("url", "target").alias("target")).where("target is not null")
    ends = F.array(F.struct("url", "target"), F.struct(F.col("target").alias("url"), canonical_form(F.col("target")).alias("target")))
    links = pages.select(F.col(url).alias("url"), canonical_form(F.col(url)).alias("target")).union(tags.select(F.inline(ends)))
    return links.where("url != target").distinct()


def judge_urls(pages: DataFrame, url: str, rules: DataFrame, links: DataFrame) -> DataFrame:
    """`pages` with `host`, `path`, `rule` and `verdict` (allow or block) for each row's url.

    An address that a rule fits gets the longest rule's verdict. Any other is judged by the addresses that
    `links` (`url, target`) connect it with: an explicit allow among them wins, else an explicit block holds
    for it as well. Addresses with neither, and null or malformed ones, are allowed. Repeated rows are judged
    alike. Columns of `pages` with the names of the new ones are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    links = stored(links.select("url", "target"), "url-links")
    component = connected_components(links, "url", "target")
    judged = with_rule(component.select("component", url_host(F.col("node")).alias("host"),
                                        url_path(F.col("node")).alias("path")), rules)
    groups = judged.where("rule is not null").groupBy("component").agg(F.bool_or("rule.allow").alias("_allowed"))
    aliases = component.join(groups.where("not _allowed"), "component").select(F.col("node").alias("_node"), "_allowed")
    own = with_rule(pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")), rules)
    allowed = F.coalesce("rule.allow", "_allowed", F.lit(True))
    return own.join(stored(aliases, "blocked-aliases"), own[url] == F.col("_node"), "left").select(
        *kept, "host", "path", F.col("rule.name").alias("rule"),
        F.when(allowed, "allow").otherwise("block").alias("verdict"))
