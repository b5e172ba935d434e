"""URL filtering with pattern rules indexed by their rarest literal token.

Rules are written as patterns: ``||`` anchors at a host or any of its
subdomains, ``*`` stands for any text, ``|`` at the end anchors there. A
pattern's literal tokens are the runs of letters and digits that a matching
URL must hold whole. Each rule is filed under the one of them that the
scanned URLs hold least often; a URL looks up its own tokens and runs only
the regular expressions filed there. Adding rules therefore costs a URL
nothing unless it shares their rarest token.

URLs are compared as host (A-Z lower-cased) followed by path, without
scheme, query and fragment. A NULL URL, or one without ``://``, has an empty
host and path and no rule fits it. Only DataFrame functions run here; a hot
host is no grouping key anywhere, since rows meet the rules in a broadcast join
and come together again by row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.inputs import free_name, read_corpus_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``name`` is what reports show; ``ranked`` rules beat patterns, longest first."""

    name: str
    pattern: str
    action: str
    ranked: bool = False


def host_rule(action: str, host_and_path: str) -> UrlRule:
    """A rule for a host, its subdomains and every path below the given one."""
    return UrlRule(host_and_path, f"||{host_and_path}", action, ranked=True)


HOST_RULES = (
    host_rule("block", "net/"),
    host_rule("allow", "example.net/en/"),
    host_rule("block", "example.com/de/"),
    host_rule("allow", "org/fr/"),
)

#: Places that hold no prose: account and shop pages, and files that are not text.
PATTERN_RULES = tuple(
    [UrlRule(p, p, "block") for p in (
        "/login/", "/login|", "/signup/", "/signup|", "/cart/", "/cart|", "/checkout/",
        "/checkout|", "/wp-admin/")]
    + [UrlRule(f".{e}", f".{e}|", "block") for e in (
        "jpg", "jpeg", "png", "gif", "svg", "mp3", "mp4", "zip", "gz", "exe", "css", "js")])


def pattern_regex(pattern: str) -> str:
    """The regular expression a pattern stands for."""
    body, head, tail = pattern, "", ""
    if body.startswith("||"):
        body, head = body[2:], r"^(?:[^/]*\.)?"
    if body.endswith("|"):
        body, tail = body[:-1], r"\z"
    return head + r"[\s\S]*".join(re.escape(part) for part in body.split("*")) + tail


def literal_tokens(pattern: str) -> list[str]:
    """Tokens every match holds whole: those with a fixed character or anchor on both sides."""
    anchored = "." + pattern[2:] if pattern.startswith("||") else f"*{pattern}"
    closed = anchored[:-1] + "." if anchored.endswith("|") else f"{anchored}*"
    return re.findall(r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", closed)


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``; A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _url_tokens(address: Column) -> Column:
    return F.array_distinct(F.split(address, "[^A-Za-z0-9]+"))


def index_rules(addresses: DataFrame, address: str, rules) -> DataFrame:
    """The rule table, each rule filed under its rarest literal token.

    Rarity is counted over all addresses, but only for tokens the rules
    hold, so the counts stay as small as the rule list. A rule without any
    literal token is filed under NULL and tried on every URL.
    """
    spark = addresses.sparkSession
    listed = spark.createDataFrame(
        [(i, r.name, pattern_regex(r.pattern), r.action, r.ranked, literal_tokens(r.pattern))
         for i, r in enumerate(rules)],
        "rule_id int, name string, regex string, action string, ranked boolean, "
        "tokens array<string>")
    tokens = listed.select("rule_id", F.explode_outer("tokens").alias("token"))
    # The rule list is an argument of the driver program: small by construction.
    wanted = F.broadcast(tokens.select("token").distinct())
    seen = (addresses.select(F.explode(_url_tokens(F.col(address))).alias("token"))
            .join(wanted, "token").groupBy("token").count())
    rarest = Window.partitionBy("rule_id").orderBy(F.coalesce("count", F.lit(0)), "token")
    filed = (tokens.join(seen, "token", "left")
             .withColumn("place", F.row_number().over(rarest)).filter("place = 1")
             .select("rule_id", "token"))
    return listed.drop("tokens").join(filed, "rule_id")


def judge_urls(pages: DataFrame, url: str, rules=HOST_RULES + PATTERN_RULES) -> DataFrame:
    """Every row of ``pages`` with a struct ``url_verdict``: host, path, rule, verdict.

    Among ranked rules the longest name wins. Without one, a URL is blocked
    if any blocking pattern fits and allowed otherwise; ``rule`` stays NULL.
    """
    row, judged = free_name(pages, "url_row"), free_name(pages, "url_verdict")
    tagged = pages.withColumn(row, F.monotonically_increasing_id())
    parts = tagged.select(row, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parts = parts.withColumn("address", F.concat(F.coalesce("host", F.lit("")),
                                                 F.coalesce("path", F.lit(""))))
    index = index_rules(parts, "address", rules)
    hits = (parts.select(row, "address", F.explode(F.array_append(
                _url_tokens(F.col("address")), F.lit(None).cast("string"))).alias("url_token"))
            .join(F.broadcast(index), F.col("url_token").eqNullSafe(F.col("token")))
            .filter(F.expr("address rlike regex")))
    best = hits.groupBy(row).agg(
        F.max(F.when(F.col("ranked"), F.struct(F.length("name"), "name", "action"))).alias("top"),
        F.max(F.when(~F.col("ranked"), F.col("action") == "block")).alias("blocked"))
    verdict = F.coalesce(F.col("top.action"),
                         F.when(F.col("blocked"), "block").otherwise("allow"))
    empty = F.lit("")
    return (tagged.join(best, row, "left")
            .withColumn(judged, F.struct(
                F.coalesce(url_host(F.col(url)), empty).alias("host"),
                F.coalesce(url_path(F.col(url)), empty).alias("path"),
                F.col("top.name").alias("rule"), verdict.alias("verdict")))
            .select(*[F.col(f"`{c}`") for c in pages.columns], judged))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_corpus_table(spark, base_dir, "pages").select("page_id", "url")
    v = F.col("url_verdict")
    return judge_urls(pages, "url").select(
        "page_id", v["host"].alias("host"), v["path"].alias("path"), v["rule"].alias("rule"),
        v["verdict"].alias("verdict"))
