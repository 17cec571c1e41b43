"""Judge urls by pattern rules that are found through their rarest word.

A rule names a host, which stands for its subdomains too, and the start of a
path; ``*`` stands for any characters of the host or path.  Every rule is posted
under the rarest of its literal words, counted over the urls at hand.  A url's
words fetch its candidate rules, and only those run their regular expression.
All of it is one expression on the row: no join, no shuffle.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.common import read_table
from sheetwise.llm.line_dedup import LOWER, UPPER


@dataclass(frozen=True)
class UrlRule:
    pattern: str
    verdict: str  # allow or block
    listed: bool = True  # a listed site outranks rules on spam names


#: Sites that are decided one by one.
SITES = (
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
)

#: Names that spam and advertising hosts carry.
SPAM_NAMES = tuple(
    UrlRule(pattern, "block", listed=False)
    for pattern in (
        "casino-*", "*-casino.", "free-bets.", "*-bets.", "poker-*", "*-poker.",
        "cheap-pills.", "*-pills.", "viagra-*", "ads-track.", "ads.", "adserver.",
        "*-loans.", "payday-*", "xxx-*", "*-porn.", "porn-*",
    )
)

INDEX_TYPE = "array<array<struct<word:string,pattern:string,rule:string,verdict:string,listed:boolean>>>"


def literal_words(pattern: str) -> list[str]:
    """Words of the pattern that stand whole in every url it fits."""
    return re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", pattern.lower())


def pattern_regex(pattern: str) -> str:
    host, slash, path = pattern.partition("/")
    quoted = re.escape(host).replace(r"\*", "[^/]*") + slash + re.escape(path).replace(r"\*", ".*")
    return rf"(?s)^(?:[^/]*\.)?{quoted}"


def url_parts(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def url_words() -> F.Column:
    """Distinct words of host and path, and the empty word, which posts rules without words."""
    words = F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit("[a-z0-9]+"), 0)
    return F.array_distinct(F.concat(words, F.array(F.lit(""))))


def rule_index(rules: tuple[UrlRule, ...], counts: dict[str, int]) -> list[list[dict]]:
    """Rules in hash buckets by their rarest literal word."""
    buckets: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        word = min(literal_words(rule.pattern), key=lambda w: (counts.get(w, 0), w), default="")
        entry = {"word": word, "pattern": pattern_regex(rule.pattern), "rule": rule.pattern}
        buckets[zlib.crc32(word.encode()) % len(buckets)].append(entry | {"verdict": rule.verdict, "listed": rule.listed})
    return buckets


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = SITES + SPAM_NAMES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``spam_rule``.

    Of the listed sites that fit, the longest pattern wins; of equally long ones
    a block.  Without any, a spam name blocks and all else is allowed.  A null
    url, or one without ``://``, has an empty host and path and is allowed.
    Input columns called like a result are replaced.
    """
    host, path = url_parts(url)
    parts = pages.select(host.alias("host"), path.alias("path"))
    known = {w for r in rules for w in literal_words(r.pattern)}
    words = parts.select(F.explode(url_words()).alias("word")).where(F.col("word").isin(sorted(known)))
    counts = {r["word"]: r["count"] for r in words.groupBy("word").count().collect()}
    buckets = rule_index(rules, counts)
    index = F.from_json(F.lit(json.dumps(buckets)), INDEX_TYPE)

    def posted(word: F.Column) -> F.Column:
        bucket = (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
        return F.filter(F.get(index, bucket), lambda r: r.word == word)

    address = F.concat("host", "path")
    judged = pages.withColumns({"_host": host, "_path": path}).withColumns({"host": F.col("_host"), "path": F.col("_path")})
    judged = judged.withColumn("_fits", F.filter(F.flatten(F.transform(url_words(), posted)), lambda r: F.regexp_like(address, r.pattern)))
    best = F.array_max(
        F.transform(
            F.filter("_fits", lambda r: r.listed),
            lambda r: F.struct(F.length(r.rule).alias("n"), (r.verdict == "block").alias("b"), r.rule.alias("rule"), r.verdict.alias("verdict")),
        )
    )
    spam = F.array_min(F.transform(F.filter("_fits", lambda r: ~r.listed), lambda r: r.rule))
    return (
        judged.withColumns({"_best": best, "spam_rule": spam})
        .withColumns(
            {
                "rule": F.col("_best.rule"),
                "verdict": F.coalesce("_best.verdict", F.when(F.col("spam_rule").isNotNull(), "block").otherwise("allow")),
            }
        )
        .drop("_host", "_path", "_fits", "_best")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    pages = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
    return pages.select("page_id", "host", "path", "rule", "verdict", "spam_rule")
