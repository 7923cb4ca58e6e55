"""URL filtering by rules, whose decisions also reach redirects and canonical aliases.

Pages that redirect to each other or name each other as canonical are one
resource.  Their URLs form components of the link graph; a URL without a rule
of its own takes its component's decision, where an allow rule outweighs any
block rule.  Spark expressions and joins only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.operators.graph import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NAMED_REFERENCES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """URLs that pages declare as their own: (a, b) from canonical links and meta refreshes.

    Relative targets are resolved against the page's URL; fragments are cut.
    """
    page = F.coalesce(F.col(url), F.lit(""))
    tags = F.concat(
        F.transform(F.regexp_extract_all(html, F.lit(r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"), 0),
                    lambda t: F.regexp_extract(t, r"(?is)\bhref\s*=\s*[\"']?([^\"'>\s]+)", 1)),
        F.transform(F.regexp_extract_all(
            html, F.lit(r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"), 0),
            lambda t: F.regexp_extract(t, r"(?is)\burl\s*=\s*[\"']?([^\"'>\s]+)", 1)))
    found = pages.where(F.col(html).rlike(r"(?i)canonical|refresh")).select(
        page.alias("a"), F.explode(tags).alias("to")).where(F.col("to") != "").withColumn("to", decode_references(F.col("to")))
    site = F.regexp_extract("a", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("a", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*(?=/))?)", 1)
    target = (F.when(F.col("to").contains("://"), F.col("to"))
              .when(F.col("to").startswith("//"), F.concat(F.regexp_extract("a", r"^([^/]*)//", 1), F.col("to")))
              .when(F.col("to").startswith("/"), F.concat(site, F.col("to")))
              .otherwise(F.concat(folder, F.lit("/"), F.col("to"))))
    return found.select(resource(F.col("a")).alias("a"), resource(target).alias("b"))


def decode_references(text: Column) -> Column:
    """Text with its numbered character references and the five of XML decoded; others stay as they are."""
    reference = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|amp|lt|gt|quot|apos);"
    named = F.create_map(*(F.lit(x) for pair in NAMED_REFERENCES.items() for x in pair))

    def character(found: Column) -> Column:
        digits = F.regexp_extract(found, "^&#[xX]?([0-9a-fA-F]+);$", 1)
        code = F.when(found.rlike("^&#[xX]"), digits).otherwise(F.hex(digits.try_cast("bigint")))
        valid = F.conv(code, 16, 10).cast("bigint").between(1, 0xD7FF) | F.conv(code, 16, 10).cast("bigint").between(0xE000, 0x10FFFF)
        return F.coalesce(named[found], F.when(valid, F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")), found)

    found = F.transform(F.regexp_extract_all(text, F.lit(reference), 0), character)
    return F.array_join(F.zip_with(F.split(text, reference, -1), F.concat(found, F.array(F.lit(""))), lambda text, char: F.concat(text, char)), "")


def resource(url: Column) -> Column:
    """A URL as a node of the link graph: up to its first ``#``, scheme and host in lower case."""
    site = F.regexp_extract(url, r"(?s)^([^/?#]*://[^/?#]*)", 1)
    return F.concat(F.translate(site, UPPER, LOWER), F.substring_index(F.substring(url, F.length(site) + 1, F.length(url)), "#", 1))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``url``: url, rule (host and path), action; no row without one.

    A rule (host, path, action) fits its host and all subdomains where the
    URL's path starts with the rule's.  Equal rules that disagree allow.
    """
    parts = F.split(url_host(F.col("url")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    hosts = urls.select("url", url_path(F.col("url")).alias("url_path"), F.explode(suffixes).alias("host"))
    fitting = hosts.join(rules.select("host", "path", "action"), "host").where(F.col("url_path").startswith(F.col("path")))
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule).alias("n"), (F.col("action") == "allow").alias("allow"), rule.alias("rule")))
    return fitting.groupBy("url").agg(best.alias("best")).select(
        "url", "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("action"))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, url: str = "url",
               html: str = "html") -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every page.

    Without a fitting rule, ``rule`` is NULL and the verdict is the
    component's: allow if a URL in it has an allow rule, else block if one has
    a block rule, else allow.  ``redirects`` holds further links as (a, b).
    A NULL URL or one without ``://`` has an empty host and path and no
    aliases but those it declares.  Repeated URLs share one verdict, columns
    of the added names are replaced, an empty table gives no rows.
    """
    key = F.coalesce(F.col(url), F.lit(""))
    links = alias_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select(resource(F.col("a")).alias("a"), resource(F.col("b")).alias("b")))
    groups = connected_components(links)
    own = match_rules(pages.select(key.alias("url")).distinct(), rules)
    group_rules = match_rules(groups.select(F.col("node").alias("url")), rules)
    decided = groups.join(group_rules, F.col("node") == F.col("url")).groupBy("component").agg(
        F.max(F.col("action") == "allow").alias("allowed"))
    by_alias = groups.join(decided, "component").select("node", F.when(F.col("allowed"), "allow").otherwise("block").alias(
        "alias_action"))
    base = pages.drop("host", "path", "rule", "verdict")
    # A page's columns travel in one struct, where their names can't clash.
    packed = base.select(F.struct("*").alias("page"), key.alias("url"))
    judged = packed.join(own, "url", "left").join(by_alias, resource(F.col("url")) == F.col("node"), "left")
    return judged.select("page.*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
                         F.coalesce("action", "alias_action", F.lit("allow")).alias("verdict"))
