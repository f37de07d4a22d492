"""URL filters: pattern rules fetched by their rarest literal token.

A rule names whole tokens (runs of ASCII letters and digits) that every URL it matches contains.
The rule is filed under the one that is rarest among the URLs at hand; a URL's tokens fetch the
rules filed under them, and only those run their regular expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probity.llm.common import LOWER, UPPER

# Rule lists up to this length are sent to every task; longer ones are joined by shuffle.
BROADCAST_RULES = 50_000


class UrlRule(NamedTuple):
    """``pattern`` is searched in host + path; every match must contain all of ``tokens``."""

    rule: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    is_site: bool = False


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host with all its subdomains, and the paths that start with ``path``."""
    whole = re.findall(r"[A-Za-z0-9]+", host) + re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)
    escaped = re.sub(r"([^A-Za-z0-9])", r"\\\1", host), re.sub(r"([^A-Za-z0-9])", r"\\\1", path)
    return UrlRule(host + path, verdict, rf"^([^/]*\.)?{escaped[0]}{escaped[1]}", tuple(whole), True)


def page_rule(name: str, pattern: str, *tokens: str) -> UrlRule:
    """A blocking rule for pages of one kind on any site."""
    return UrlRule(name, "block", pattern, tokens)


SITE_RULES = (
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
)
# Pages without prose of their own: accounts, shops' baskets, search results, feeds and gambling.
PAGE_RULES = (
    page_rule("login", r"/login([/.]|$)", "login"),
    page_rule("signup", r"/signup([/.]|$)", "signup"),
    page_rule("cart", r"/cart([/.]|$)", "cart"),
    page_rule("checkout", r"/checkout([/.]|$)", "checkout"),
    page_rule("search", r"/search([/.]|$)", "search"),
    page_rule("feed", r"/feed/?$", "feed"),
    page_rule("wp-admin", r"/wp-admin/", "wp", "admin"),
    page_rule("casino", r"(^|[./_-])casino([./_-]|$)", "casino"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(address, "[^A-Za-z0-9]+"))


def _rule_table(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """One row per rule: its fields and its rarest token among the addresses of ``pages``."""
    rows = [F.struct(F.lit(r.rule).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
                     F.lit(r.is_site).alias("is_site"), F.array(*map(F.lit, r.tokens)).alias("tokens")) for r in rules]
    table = pages.sparkSession.range(1).select(F.inline(F.array(*rows)))
    by_token = table.select("*", F.explode("tokens").alias("token"))
    wanted = by_token.select("token").distinct()
    seen = (pages.select(F.explode(_tokens(F.col("address"))).alias("token"))
            .join(_small(wanted, rules), "token").groupBy("token").count())
    return (by_token.join(seen, "token", "left").groupBy("rule", "verdict", "pattern", "is_site")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), F.col("token"))).getField("token").alias("token")))


def _small(table: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    return F.broadcast(table) if len(rules) <= BROADCAST_RULES else table


def judge(pages: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES + PAGE_RULES, default: str = "allow") -> DataFrame:
    """Verdict per page: page_id, host, path, rule (the site rule that decides, else null), verdict, page_rule.

    The longest fitting site rule decides; without one, a fitting page rule; else ``default``.
    Null URLs, empty ones and those without ``://`` fit no rule. Every row is returned, repeated
    ones too; other columns are ignored; an empty table gives an empty result.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    split = split.withColumn("address", F.concat("host", "path"))
    filed = _small(_rule_table(split, rules), rules)
    fits = F.rlike(F.col("address"), F.col("pattern"))
    best = F.max(F.when(fits, F.struct("is_site", F.length("rule").alias("size"), "rule", "verdict")))
    # Each row has the empty token once, and no rule has it: it counts the rows that are equal.
    tokens = F.array_union(F.array(F.lit("")), _tokens(F.col("address")))
    judged = (split.select("*", F.explode(tokens).alias("token")).join(filed, "token", "left")
              .groupBy("page_id", "url", "host", "path").agg(best.alias("best"), F.count_if(F.col("token") == "").alias("copies"))
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    return judged.select("page_id", "host", "path", F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                         F.when(~F.col("best.is_site"), F.col("best.rule")).alias("page_rule"))
