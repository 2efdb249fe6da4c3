"""Allow or block pages by rules, and pass blocks on to the other addresses of a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import stored
from postpulse.llm.components import connected_components

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VALUE = r"""\s*=\s*["']?\s*"""


def url_parts(url: Column) -> Column:
    """Struct of ``host`` and ``path``. The host runs from the first ``://`` to the next
    slash, question mark or hash, A-Z as a-z; the path goes on to a question mark or hash.
    Both are empty if the url is null or has no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return F.struct(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _CAPITALS, _SMALL).alias("host"),
                    F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Edges (url, same_as) from the canonical links and refresh redirects in the pages.

    Relative targets are resolved against the page's address, ``./`` and ``../`` at their
    front included. Places on the same page (``#top``), addresses without ``://`` such as
    mail links, and pages without url or html give no edge.
    """
    url = F.col(url_column)
    tags = F.regexp_extract_all(F.col(html_column), F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    canonical = F.rlike("tag", F.lit(rf"(?i)\brel{_VALUE}canonical\b"))
    refresh = F.rlike("tag", F.lit(rf"(?i)\bhttp-equiv{_VALUE}refresh\b"))
    target = (F.when(canonical, F.regexp_extract("tag", rf"(?i)\bhref{_VALUE}([^\"'\s>]+)", 1))
              .when(refresh, F.regexp_extract("tag", rf"(?i)\burl{_VALUE}([^\"'\s>]+)", 1)))
    address = r"^([^/?#]*:)//[^/?#]*"
    scheme, site = F.regexp_extract("url", address, 1), F.regexp_extract("url", address, 0)
    path = F.regexp_extract("url", address + "([^?#]*)", 2)
    up, names = F.regexp_extract("target", r"^\.[./]*/", 0), F.split(path, "/")
    folders = F.slice(names, F.lit(1), F.greatest(F.size(names) - 1 - F.regexp_count(up, F.lit(r"\.\./")), F.lit(1)))
    below = F.concat(site, F.array_join(folders, "/"), F.lit("/"), F.substr("target", F.length(up) + 1))
    whole = (F.when(F.rlike("target", F.lit(r"^[A-Za-z][A-Za-z0-9+.-]*://")), F.col("target"))
             .when((site == "") | F.rlike("target", F.lit("^(?:#|[A-Za-z][A-Za-z0-9+.-]*:)")), None)
             .when(F.startswith("target", F.lit("//")), F.concat(scheme, "target"))
             .when(F.startswith("target", F.lit("/")), F.concat(site, "target"))
             .when(F.startswith("target", F.lit("?")), F.concat(site, path, "target"))
             .when(F.col("target") != "", below))
    return (pages.select(url.alias("url"), F.explode(tags).alias("tag")).where(canonical | refresh)
            .select("url", target.alias("target")).select("url", whole.alias("same_as"))
            .where("url is not null and same_as is not null"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each url, for urls that any rule fits: url, rule, verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all hosts below it if
    the url's path starts with the rule's path. Equally long ones: the longer host, then
    allow. Every host is joined to the rules of the names above it, so a list of any
    length works.
    """
    names = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(
        F.slice(names, i, F.size(names)), "."))
    listed = rules.select(F.col("host").alias("above"), F.col("path").alias("start"), "verdict")
    weight = F.struct(F.length("rule"), F.length("above"), F.col("verdict") == "allow", "rule")
    return (urls.select("url", url_parts(F.col("url")).alias("parts")).select("url", "parts.*").where("host != ''")
            .select("url", "path", F.explode(above).alias("above")).join(listed, "above")
            .where(F.startswith("path", "start")).withColumn("rule", F.concat("above", "start"))
            .groupBy("url").agg(F.max(F.struct(weight.alias("weight"), "rule", "verdict")).alias("best"))
            .select("url", "best.rule", "best.verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None,
                id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Allow or block every page: page_id, host, path, rule, verdict.

    A rule that fits a page's own url decides (see ``fitting_rules``). Other pages follow
    the addresses they are reached by: urls joined by redirects (two columns, from and to),
    refresh redirects or canonical links, however long the chain, are one page. If a rule
    allows any of them the page is allowed, else if a rule blocks any it is blocked. All
    others are allowed; ``rule`` is null unless the page's own url has one.

    One row per row of ``pages``: null urls and urls without ``://`` have an empty host and
    path and are allowed, repeated rows get equal results, and an empty table gives no rows.
    """
    links = page_links(pages, url_column, html_column)
    if redirects is not None:
        links = links.unionAll(redirects)
    links = stored(links.distinct(), "url-filter")
    groups = stored(connected_components(links, "url-filter").select(F.col("node").alias("url"), "component"), "url-filter")
    urls = pages.select(F.col(url_column).alias("url")).unionAll(groups.select("url")).where("url is not null").distinct()
    ruled = stored(fitting_rules(urls, rules), "url-filter")
    decided = groups.join(ruled, "url").groupBy("component").agg(F.min("verdict").alias("by_alias"))
    shared = stored(groups.join(decided, "component").select("url", "by_alias"), "url-filter")
    return (pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
            .join(ruled, "url", "left").join(shared, "url", "left")
            .select("page_id", url_parts(F.col("url")).alias("parts"), "rule",
                    F.coalesce("verdict", "by_alias", F.lit("allow")).alias("verdict"))
            .select("page_id", "parts.host", "parts.path", "rule", "verdict"))


def rule_table(like: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table for ``judge_pages`` from (host, path, verdict) triples, in the session of ``like``."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return like.sparkSession.range(1).select(F.inline(F.array(*rows)))
