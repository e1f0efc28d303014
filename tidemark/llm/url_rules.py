"""Allow and block rules for URLs, found through each rule's rarest literal token.

A rule is a regular expression over an address (host and path) with the
literal tokens that any matching address must hold. The rule is filed under
the one of them that the fewest addresses hold. An address fetches the rules
filed under its own tokens, and only those expressions run on it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where addresses are cut into tokens.
SEPARATORS = "[./-]"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the addresses that ``pattern`` finds; the heaviest matching rule wins."""

    name: str | None
    verdict: str
    pattern: str
    weight: int
    literals: Sequence[str] = field(default=())


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with its subdomains and the paths that start as given, like ``example.net/en/``."""
    host, slash, path = site.partition("/")
    whole = re.split(SEPARATORS, host) + re.split(SEPARATORS, path)[:-1]  # the last may go on in the address
    pattern = r"^([^/]*\.)?" + _quoted(host) + _quoted(slash + path)
    return UrlRule(site, verdict, pattern, len(site), [t for t in whole if t])


def host_word_rule(word: str) -> UrlRule:
    """Block hosts that hold ``word`` between dots or hyphens; any site rule outweighs it."""
    return UrlRule(None, "block", rf"^([^/]*[.-])?{_quoted(word)}([.-][^/]*)?(/|$)", 0, [word])


def _as_row(rule: UrlRule) -> Column:
    return F.struct(
        F.lit(rule.name).cast("string").alias("name"),
        F.lit(rule.verdict).alias("verdict"),
        F.lit(rule.pattern).alias("pattern"),
        F.lit(rule.weight).alias("weight"),
        F.array(*map(F.lit, rule.literals or [""])).alias("literals"),
    )


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


#: Words in host names that mark sites made to catch searches or clicks.
SPAM_WORDS = ("casino", "farm", "pills", "poker", "porn", "spam", "viagra", "warez")
SPAM_RULES = tuple(host_word_rule(word) for word in SPAM_WORDS)


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Judge each page's url: (page_id, host, path, rule, verdict), one row per input row.

    Null urls and urls without ``://`` have an empty host and path and get the
    default unless a rule fits the empty address. Among fitting rules the
    heaviest wins, ties going to ``block``, then to the first name. Repeated
    rows are judged alike. Each distinct address is looked up once, so a very
    common one costs no more than others.
    """
    spark = pages.sparkSession
    host, path = host_and_path("url")
    parsed = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    addresses = parsed.select(F.concat("host", "path").alias("address")).distinct()
    # The empty token stands for every address, for rules without a literal.
    tokens = addresses.select(
        "address", F.explode(F.array_distinct(F.array_append(F.split("address", SEPARATORS), ""))).alias("token")
    )
    filed = spark.range(1).select(F.inline(F.array(*map(_as_row, rules))))
    wanted = filed.select(F.explode("literals").alias("token")).distinct()
    holders = tokens.join(wanted, "token", "left_semi").groupBy("token").count()
    index = (
        filed.select("*", F.explode("literals").alias("token"))
        .join(holders, "token")
        .groupBy("name", "verdict", "pattern", "weight")
        .agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    )
    fitting = tokens.join(index, "token").where(F.expr("address rlike pattern"))
    best = fitting.groupBy("address").agg(
        F.max_by(F.struct("name", "verdict"), F.struct("weight", "verdict", "name")).alias("best")
    )
    return (
        parsed.withColumn("address", F.concat("host", "path"))
        .join(best, "address", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.name").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
