"""Allow and block pages by URL rules, also under their other addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotkit.operators.graph import link_components
from depotkit.session import stored


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def resolved(address: Column, base: Column) -> Column:
    """Where a link to ``address`` leads on the page ``base``: an address may
    leave out the scheme, the site, the folder or the page itself; ``.`` and
    ``..`` in its path are then followed. Whole addresses stay as they are."""
    part = lambda pattern: F.regexp_extract(base, pattern, 0)
    site, folder = part("^[^/?#]*://[^/?#]*"), F.regexp_extract(base, "^[^/?#]*://[^/?#]*([^?#]*/)", 1)
    given = address.rlike("^[A-Za-z][A-Za-z0-9+.-]*:")
    whole = (F.when(given, address)
              .when(address.startswith("//"), F.concat(part("^[^/?#]*:(?=//)"), address))
              .when(address.startswith("/"), F.concat(site, address))
              .when(address.startswith("?"), F.concat(part("^[^?#]*"), address))
              .when(address.startswith("#"), F.concat(part("^[^#]*"), address))
              .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), address)))
    steps = F.split(url_path(whole), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda way, step:
                         F.when(step == "..", F.slice(way, 1, F.greatest(F.size(way) - 1, F.lit(1))))
                          .when(step == ".", way).otherwise(F.concat(way, F.array(step))))
    path = F.concat(F.array_join(walked, "/"), F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise(""))
    return F.when(~given & url_path(whole).rlike(r"/\.\.?(/|$)"), F.concat(
        F.regexp_extract(whole, "^[^/?#]*://[^/?#]*", 0), path, F.regexp_extract(whole, "[?#].*$", 0))).otherwise(whole)


def declared_aliases(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url`` and ``other`` for pages whose HTML names a canonical address
    (``<link rel=canonical>``) or sends the reader on (``<meta http-equiv=refresh>``).
    Relative addresses start from the page's own, or from its ``<base>``."""
    html = F.col(html_col)
    link = F.regexp_extract(html, r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    meta = F.regexp_extract(html, r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    base = F.regexp_extract(html, r"(?is)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    plain = lambda address: F.regexp_replace(address, "&amp;", "&")
    return (pages.where(F.col(url_col).isNotNull() & html.rlike("(?i)<(link|meta)\\b"))
                 .select(F.col(url_col).alias("url"), base.alias("base"), F.explode(F.array(link, meta)).alias("target"))
                 .where("target != ''")
                 .withColumn("base", F.when(F.col("base") == "", F.col("url")).otherwise(resolved(plain("base"), F.col("url"))))
                 .select("url", resolved(plain("target"), F.col("base")).alias("other"))
                 .where(F.col("other").rlike("^[^/?#]*://")))


def judge_pages(pages: DataFrame, rules: DataFrame, aliases: DataFrame, id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, ``rule``,
    ``verdict`` and ``alias_of``.

    ``rules`` holds ``host``, ``path`` (empty or from ``/`` on) and ``verdict``
    (allow or block). A rule fits its host and all subdomains of it if the
    page's path starts with the rule's; of several the longest decides.
    ``aliases`` holds pairs ``url``, ``other`` of addresses of the same page,
    such as redirects or canonical links; they join in both directions and
    over any number of steps. A page that no rule fits is blocked if a rule
    blocks one of its other addresses (``alias_of`` names the first) and
    allowed otherwise: a rule that allows a page holds whatever its aliases.

    A NULL url or one without ``://`` has an empty host and path, no rule and
    no aliases. Other columns are ignored.
    """
    urls = stored(pages.select(F.col(url_col).alias("url")).unionByName(aliases.select("url")).unionByName(
        aliases.select(F.col("other").alias("url"))).where("url IS NOT NULL").distinct(), "url-all")
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    fitting = (urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
                   .where("host != ''").select("url", "path", F.explode(domains).alias("domain"))
                   .join(rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict"), "domain")
                   .where(F.col("path").startswith(F.col("start"))))
    rule = F.struct(F.length(F.concat("domain", "start")).alias("size"), F.concat("domain", "start").alias("rule"),
                    (F.col("verdict") == "allow").alias("allow"))
    ruled = stored(fitting.groupBy("url").agg(F.max(rule).alias("r")).select("url", "r.rule", "r.allow"), "url-ruled")

    group = stored(link_components(aliases.where("url LIKE '%://%' AND other LIKE '%://%'"), "url", "other"), "url-groups")
    blocked = stored(group.join(ruled.where("NOT allow"), group["node"] == ruled["url"])
                          .groupBy("component").agg(F.min("node").alias("alias_of")), "url-blocked")
    inherited = group.join(blocked, "component").select(F.col("node").alias("url"), "alias_of")
    known = stored(ruled.join(inherited, "url", "full_outer").select(
        F.col("url").alias("_url"), F.col("rule").alias("_rule"), F.col("allow").alias("_allow"),
        F.when(F.col("rule").isNull(), F.col("alias_of")).alias("_alias")), "url-known")
    url = F.col(url_col)
    return pages.select(F.col(id_col), url.alias("_page")).join(known, F.col("_page") == F.col("_url"), "left").select(
        id_col, url_host(F.col("_page")).alias("host"), url_path(F.col("_page")).alias("path"), F.col("_rule").alias("rule"),
        F.when(F.coalesce("_allow", F.col("_alias").isNull()), "allow").otherwise("block").alias("verdict"),
        F.col("_alias").alias("alias_of"))
