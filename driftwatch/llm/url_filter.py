"""Judge URLs by allow and block rules, and carry blocks over to their aliases.

A blocked page stays reachable through redirects, canonical links and spellings
of its address. Such addresses form one component of a graph, and what the
rules say of one member holds for the members that no rule names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.components import connected_components

RULE_SCHEMA = "verdict string, host string, path string"
TRACKING_PARAMETERS = "utm_[a-z]+|gclid|fbclid|ref"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; empty for null and for text without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for the host."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def canonical_address(url: Column) -> Column:
    """One spelling for an address: https, no fragment, no tracking parameters,
    no slash at the end. Null where ``url`` has no ``://``."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.concat(F.lit("&"), query), f"&({TRACKING_PARAMETERS})=[^&]*", "")
    kept = F.regexp_replace(kept, "^&+", "")
    return F.when(F.instr(url, "://") > 0, F.concat(
        F.lit("https://"), url_host(url), F.regexp_replace(url_path(url), "/+$", ""),
        F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def declared_address(html: Column) -> Column:
    """The absolute address a page declares as its own: a redirect, else a
    canonical link; null when it declares none."""
    tag = F.coalesce(
        *[F.nullif(F.regexp_extract(html, pattern, 0), F.lit("")) for pattern in (
            r"(?is)<meta\b[^>]*http-equiv\s*=\s*[\"']?refresh[^>]*>",
            r"(?is)<link\b[^>]*rel\s*=\s*[\"']?canonical[^>]*>")])
    return F.nullif(F.regexp_extract(tag, r"(?i)(?:href\s*=|url\s*=)\s*[\"']?(https?://[^\"'\s>]+)", 1), F.lit(""))


def _matched(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, host, path, rule, decided`` for distinct ``url`` rows."""
    parsed = addresses.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = F.struct(
        (F.length("r.host") + F.length("r.path")).alias("length"),
        (F.col("r.verdict") == "allow").alias("allows"),
        F.concat("r.host", "r.path").alias("rule"), F.col("r.path").alias("start"), F.col("r.verdict").alias("decided"))
    by_host = (parsed.select("host").distinct().withColumn("suffix", F.explode(suffixes)).alias("h")
               .join(rules.alias("r"), F.col("h.suffix") == F.col("r.host"))
               .groupBy("h.host").agg(F.collect_list(found).alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["start"])))
    return (parsed.join(by_host, "host", "left").withColumn("best", best)
            .select("url", "host", "path", F.col("best.rule").alias("rule"), F.col("best.decided").alias("decided")))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None,
               id_col: str = "page_id", url_col: str = "url", html_col: str | None = "html") -> DataFrame:
    """Return ``id_col, host, path, rule, verdict, aliases`` for every page.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule fits
    its host and all subdomains when the path starts with the rule's. The longest
    rule wins; of equally long ones, an allowing one. ``redirects`` may add known
    redirects (two columns, from and to).

    A page that a rule fits gets that rule's verdict. Any other page is blocked if
    a rule blocks one of its aliases and no rule allows one; else it is allowed.
    ``aliases`` counts the addresses in its component, itself included.

    Null, empty or scheme-less URLs have an empty host and path, match no rule,
    have no alias and are allowed. Repeated pages each get their row. Other columns
    of ``pages`` are not read, whatever their names.
    """
    page = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        (F.col(html_col) if html_col else F.lit(None).cast("string")).alias("html"))
    named = page.where(F.instr("url", "://") > 0)
    edges = named.select("url", F.explode(F.array_compact(F.array(
        canonical_address(F.col("url")), canonical_address(declared_address(F.col("html")))))).alias("alias"))
    if redirects is not None:
        source, target = (F.col(f"`{c}`") for c in redirects.columns)
        for a, b in ((source, target), (source, canonical_address(source)), (target, canonical_address(target))):
            edges = edges.unionByName(redirects.select(a.alias("url"), b.alias("alias")))
    component = connected_components(edges)
    addresses = page.select("url").union(component.select("node")).where("url is not null").distinct()
    judged = (_matched(addresses, rules).join(component.withColumnRenamed("node", "url"), "url", "left")
              .withColumn("component", F.coalesce("component", "url")).checkpoint())
    blocked = judged.groupBy("component").agg(
        F.count("*").alias("aliases"),
        (F.max(F.coalesce(F.col("decided") == "block", F.lit(False)))
         & ~F.max(F.coalesce(F.col("decided") == "allow", F.lit(False)))).alias("blocks"))
    by_url = judged.join(blocked, "component").select(
        "url", "host", "path", "rule", "aliases",
        F.coalesce("decided", F.when(F.col("blocks"), "block").otherwise("allow")).alias("verdict"))
    return page.select("id", "url").join(by_url, "url", "left").select(
        F.col("id").alias(id_col), F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"), F.coalesce("aliases", F.lit(1)).alias("aliases"))
