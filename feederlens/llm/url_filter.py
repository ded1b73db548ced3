"""Block and allow rules for web pages, carried over redirects and canonical links.

A rule names a host and the start of a path, and fits the host's subdomains too;
the longest rule that fits a URL decides. Pages without a rule follow their
aliases: pages that redirect to each other or name each other as canonical form a
group, and a group with a blocked URL is blocked unless one of its URLs is
explicitly allowed. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlens.operators.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Where a page says that it is another one: <link rel=canonical href=...> and <meta http-equiv=refresh ... url=...>.
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column | str) -> Column:
    """A URL without scheme, default port and fragment, the same for http and https; an empty path is the root."""
    rest = F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return F.concat(F.regexp_replace(url_host(url), ":(80|443)?$", ""), F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def _unescaped(value: Column) -> Column:
    """An HTML attribute with its ampersands decoded; no other character of a web address needs escaping there."""
    return F.regexp_replace(value, "(?i)&(amp|#38|#x26);", "&")


def decided(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct (host, path), with its ``verdict``; places without one are left out."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("_end"), F.col("path").alias("_start"), "verdict",
                         F.concat("host", "path").alias("rule")).distinct()
    fits = places.select("host", "path").distinct().withColumn("_end", F.explode(ends)).join(named, "_end").where("startswith(path, _start)")
    best = F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def _without_dots(path: Column) -> Column:
    """A path from the root with its ``.`` and ``..`` segments resolved."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    step = lambda done, part: (F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
                                .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    return F.array_join(F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), step), "/")


def resolved(target: Column, url: Column) -> Column:
    """The whole URL that a link ``target`` on the page ``url`` means; null if it isn't a web address."""
    path, rest = F.regexp_extract(target, "^([^?#]*)", 1), F.regexp_extract(target, "^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(url), "^/(.*/)", 1))
    root = F.concat(F.lit("http://"), url_host(url))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
             .when(target.startswith("//"), F.concat(F.lit("http:"), target))
             .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (url_host(url) == ""), None)
             .when(target.startswith("#"), url)
             .when(target.startswith("?"), F.concat(root, url_path(url), target))
             .when(target.startswith("/"), F.concat(root, _without_dots(path), rest))
             .otherwise(F.concat(root, _without_dots(F.concat(folder, path)), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) addresses of canonical links and refresh redirects in the pages' HTML; ``<base>`` isn't considered."""
    target = F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1)))
    found = pages.select("url", target.alias("to")).where("url is not null and to != ''").withColumn("to", _unescaped(F.col("to")))
    return found.select(_address("url").alias("source"), _address(resolved(F.col("to"), F.col("url"))).alias("target")).where("target is not null and source != target")


def filter_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Judge every page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` has host, path and verdict. ``redirects`` may add known redirects
    between URLs (source, target) to those in the HTML. ``rule`` is null where
    none fits; such a page follows its aliases, and is allowed without any.
    Null URLs and those without ``://`` have an empty host and path. Of rules
    that are equally long, the later one in alphabetical order wins.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(_address("source").alias("source"), _address("target").alias("target")))
    links = links.distinct().checkpoint()
    named = links.select(F.col("source").alias("address")).union(links.select("target")).distinct()
    as_url = F.concat(F.lit("://"), "address")
    placed = connected_components(named, links, "address", "source", "target").withColumns({"host": url_host(as_url), "path": url_path(as_url)})
    alias = F.when(F.max(F.col("verdict") == "allow"), "allow").when(F.max(F.col("verdict") == "block"), "block")
    groups = placed.join(decided(placed, rules), ["host", "path"], "left").groupBy("component").agg(alias.alias("_alias"))
    aliases = placed.join(groups, "component").select(F.col("address").alias("_address"), "_alias")

    judged = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), _address("url").alias("_address"))
    return (judged.join(decided(judged, rules), ["host", "path"], "left").join(aliases, "_address", "left")
                  .select("page_id", "host", "path", "rule", F.coalesce("verdict", "_alias", F.lit("allow")).alias("verdict")))
