"""URL filter: rules indexed by their rarest literal token.

Every rule names words that each URL it matches must hold. It is filed under
the rarest of them in the corpus. A URL's words fetch the rules filed under
them, and only those run their regular expression.

A rule is matched against the URL's host and path, written together. A URL
that is null or has no '://' has neither, so no rule matches it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORD = "[^A-Za-z0-9]+"

#: Rule lists up to this length are broadcast; a longer list is joined as Spark sees fit.
SMALL_LIST = 100_000


class Rule(NamedTuple):
    name: str
    verdict: str
    pattern: str
    #: Words that a matching host and path must hold whole, between characters other than ASCII letters and digits.
    words: tuple[str, ...]
    #: Of the rules that match a URL, the one of the highest rank decides; then the longest name, then the last by name.
    rank: int = 0


def place(name: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and a start of the path, such as 'example.org/en/'."""
    # A path may go on within the last word, and so need not hold it whole.
    closed = name if re.search(NOT_WORD + "$", name) else re.sub("[A-Za-z0-9]+$", "", name)
    return Rule(name, verdict, r"(?s)^(?:[^/]*\.)?" + re.escape(name), tuple(filter(None, re.split(NOT_WORD, closed))), rank=1)


def host_phrase(phrase: str) -> Rule:
    """A rule that blocks hosts with a hyphenated phrase in their name, such as 'free-bets'."""
    return Rule(phrase, "block", f"(?s)^(?:[^/]*[.-])?{re.escape(phrase)}(?:[.:-][^/]*)?(?:/|$)", tuple(phrase.split("-")))


PLACES = (
    place("org/", "allow"),
    place("example.org/es/", "block"),
    place("example.org/en/1", "block"),
    place("com/fr/", "allow"),
    place("com/de/", "block"),
)

#: Names of hosts that sell bets, pills, adult content, advertisements or links.
UNWANTED_HOSTS = tuple(map(host_phrase, ("casino-win", "free-bets", "cheap-pills", "adult-x", "ads-track", "spam-farm")))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in ASCII lower case, and the path; both empty without '://'."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), ascii_uppercase, ascii_lowercase), F.coalesce(path, F.lit(""))


def rule_index(places: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rules with the word each is filed under: its rarest in ``places``, by the number of places that hold it."""
    wanted = sorted({word for rule in rules for word in rule.words})
    held = places.select(F.explode("words").alias("word")).where(F.col("word").isin(wanted))
    counts = {row.word: row["count"] for row in held.groupBy("word").count().collect()}  # a row for each word of the rules at most
    filed = [(min(rule.words, key=lambda word: (counts.get(word, 0), word)), *rule._replace(words=None)) for rule in rules]
    index = places.sparkSession.createDataFrame(filed, "word string, rule string, verdict string, pattern string, words string, rank int")
    index = index.drop("words")
    return F.broadcast(index) if len(rules) <= SMALL_LIST else index


def judge(df: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """The rows with ``host``, ``path`` and the ``rule`` and ``verdict`` that decide; both are null where no rule matches.

    Equal URLs are judged once. Columns of these names are replaced.
    """
    host, path = host_and_path(F.col(url))
    rows = df.withColumns({"host": host, "path": path}).drop(*({"rule", "verdict"} & set(df.columns)))
    places = rows.select("host", "path").distinct()
    places = places.withColumn("words", F.array_distinct(F.split(F.concat("host", "path"), NOT_WORD)))
    fetched = places.withColumn("word", F.explode("words")).join(rule_index(places, rules), "word")
    matching = fetched.where(F.rlike(F.concat("host", "path"), F.col("pattern")))
    decided = matching.groupBy("host", "path").agg(
        F.max(F.struct("rank", F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    )
    decided = decided.select("host", "path", "best.rule", "best.verdict")
    return rows.join(decided, ["host", "path"], "left")
