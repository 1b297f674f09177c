"""URL filtering that follows a page through its aliases.

Block and allow rules name a host, with all its subdomains, and a path that
the url's path starts with; the longest rule decides. A blocked page often
stays reachable under other urls, so urls that redirect to each other or
declare the same canonical link form one connected component, and an alias
without a rule of its own takes over the component's decision. An explicit
allow goes before a block there. Urls that differ only in scheme, ``www.`` or
``m.``, tracking parameters, fragment or a page's ending are one node from
the start. Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.functions.joins import small
from fleetplan.llm.graph import components
from fleetplan.llm.tables import saved

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for null."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def same_page(url: Column) -> Column:
    """A form that trivial variants of a url share: host and path without their usual additions, and the query."""
    host, path = url_parts(url)
    query = F.regexp_replace(F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1), r"(?:\A|&)(?:utm_\w+|ref|gclid|fbclid)=[^&]*", "")
    return F.concat_ws("", F.regexp_replace(host, r"\A(?:www|m)\.", ""), F.regexp_replace(path, r"(?:/index)?(?:\.html?|/)\z", ""), F.lit("?"), F.regexp_replace(query, r"\A&", ""))


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken."""
    ended = F.when(path.rlike(r"/\.\.?\z"), F.concat(path, F.lit("/"))).otherwise(path)
    first = F.array(F.lit(""))

    def step(done, name):
        up = F.when(F.size(done) > 1, F.slice(done, F.lit(1), F.size(done) - 1)).otherwise(first)
        return F.when(name == "..", up).when(name == ".", done).otherwise(F.array_append(done, name))

    steps = F.split(F.substring(ended, F.lit(2), F.length(ended)), "/")
    return F.when(path.contains("/."), F.array_join(F.aggregate(steps, first, step), "/")).otherwise(path)


def resolved(url: Column, target: Column) -> Column:
    """The full url that a link ``target`` on the page ``url`` leads to; null if it leads to no other page."""
    site, path = F.regexp_extract(url, r"\A[^/?#]*://[^/?#]*", 0), url_parts(url)[1]
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)\A/(.*/)?", 1))
    full = (
        F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
        .when(target.startswith("//"), F.concat(F.lit("https:"), target))
        .when((target == "") | target.startswith("#") | (site == ""), F.lit(None))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .otherwise(F.concat(site, folder, target))
    )
    start, way, rest = (F.regexp_extract(full, r"(?s)\A([^/?#]*://[^/?#]*)([^?#]*)(.*)", i) for i in (1, 2, 3))
    return F.concat(start, _without_dots(way), rest)


def link_targets(url: Column, html: Column) -> Column:
    """The urls that a page declares canonical and redirects to at once, as an array without nulls."""
    canonical = F.regexp_extract(F.regexp_extract(html, r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    written = F.filter(F.array(canonical, refresh), lambda t: t != "")
    return F.array_compact(F.transform(written, lambda t: resolved(url, F.regexp_replace(t, "(?i)&(?:amp|#0*38|#x0*26);", "&"))))


def _decided(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, decision)`` of the places that some rule fits; the longest, and allow if two are equal."""
    names = F.split("host", r"\.")
    suffixes = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    tried = places.withColumn("_suffix", F.explode(suffixes))
    rules = small(rules.select(F.col("host").alias("_suffix"), F.col("path").alias("_start"), F.col("verdict").alias("decision")))
    found = tried.join(rules, "_suffix").where(F.col("path").startswith(F.col("_start")))
    rule = F.concat("_suffix", "_start")
    best = F.max(F.struct(F.length(rule), F.col("decision") == "allow", rule.alias("rule"), "decision")).alias("best")
    return found.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.decision")


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block), and
    ``redirects``, if known from a crawl, ``url`` and ``target``. The verdict is
    the rule's; without a rule it is allow if an alias is explicitly allowed,
    else block if one is blocked, else allow. A null url, or one without
    ``://``, has no host, no rule and no alias, and is allowed.
    """
    host, path = url_parts(F.col("url"))
    linked = F.when(host != "", same_page(F.col("url")))
    targets = link_targets(F.col("url"), F.col("html"))
    read = saved(pages.select("page_id", host.alias("host"), path.alias("path"), linked.alias("node"), targets.alias("targets")))
    links = read.select("node", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select(same_page(F.col("url")).alias("node"), "target"))
    links = saved(links.where("target is not null").withColumn("other", same_page(F.col("target"))))
    ends = links.select(*(c.alias(n) for n, c in zip(("host", "path"), url_parts(F.col("target")), strict=True)), F.col("other").alias("node"))
    places = read.select("host", "path", "node").unionByName(ends).where("host != ''")
    decided = saved(_decided(places.select("host", "path").distinct(), rules))
    aliases = components(links, "node", "other")
    told = places.distinct().join(decided, ["host", "path"]).groupBy("node").agg(F.min("decision").alias("decision"))
    told = told.join(aliases, "node", "left").withColumn("component", F.coalesce("component", "node"))
    told = told.groupBy("component").agg(F.min("decision").alias("shared"))  # allow sorts before block
    judged = read.join(decided, ["host", "path"], "left").join(aliases, "node", "left").withColumn("component", F.coalesce("component", "node"))
    verdict = F.coalesce("decision", "shared", F.lit("allow"))
    return judged.join(told, "component", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
