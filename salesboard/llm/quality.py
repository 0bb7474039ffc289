"""Quality rules kept in a ledger of failure bits.

``ledger`` evaluates every rule once per text and stores the measurements and
one bit per failed rule. What a policy keeps is then a bit test, so policies
can change, and be compared rule by rule, without reading a text again.

A null text is measured as an empty one. All work is in built-in functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.functions.codecs import let

#: A word is a run of characters other than the ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

#: Words in a window that counts as a repeated passage when the text holds it twice.
WINDOW = 8

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

#: Conditions that fail a text, in the order of their bits. New rules go to the end, so that stored ledgers stay valid.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "repeated_lines": lambda m: (m["n_lines"] >= 4) & (2 * m["n_dup_lines"] > m["n_lines"]),
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 15 * m["n_words"],
    "shouting": lambda m: 100 * m["n_capitals"] > 30 * m["word_chars"],
}

#: Rules by policy. A published policy doesn't change; a change gets a new name.
POLICIES = {
    "length-and-repetition-1": ("few_words", "repeated_passages"),
    "prose-1": tuple(RULES),
    # Short texts can be good prose too.
    "prose-any-length-1": tuple(rule for rule in RULES if rule != "few_words"),
}


def mask(rules: Iterable[str]) -> int:
    """The bits of some rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in rules)


def _words_in_repeats(words: Column) -> Column:
    """How many words stand in a window that the text holds twice or more."""

    def joined(hashes: Column, step: int) -> Column:
        """Hashes of twice as many words, each from two neighbours."""
        return F.transform(hashes, lambda x, k: F.xxhash64(x, F.get(hashes, k + step)))

    def whole(hashes: Column) -> Column:
        """Without the windows that run past the end."""
        return F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def beside_equal(ordered: Column, key) -> Column:
        """The elements of a sorted array whose key equals a neighbour's."""
        same = lambda x, k: F.coalesce(key(F.get(ordered, k)) == key(x), F.lit(False))
        return F.filter(ordered, lambda x, k: same(x, k + 1) | same(x, F.when(k > 0, k - 1)))

    def repeated(hashes: Column) -> Column:
        # Numbers sort much faster than pairs: 36 bits of the hash before the start find the few windows worth pairing.
        packed = F.transform(hashes, lambda x, k: F.shiftleft(x, 28).bitwiseOR(k.cast("long")))
        few = let(F.sort_array(packed), lambda x: beside_equal(x, lambda y: F.shiftright(y, 28)))
        starts = F.transform(few, lambda x: x.bitwiseAND((1 << 28) - 1).cast("int"))
        pairs = F.transform(starts, lambda start: F.struct(F.get(hashes, start).alias("hash"), start.alias("start")))
        twice = let(F.sort_array(pairs), lambda x: beside_equal(x, lambda y: y["hash"]))
        return let(F.sort_array(F.transform(twice, lambda x: x["start"])), covered)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(repeated(hashes))

    by_word = F.transform(words, lambda word: F.xxhash64(word))
    by_window = reduce(lambda h, step: let(h, lambda x: joined(x, step)), (1, 2, WINDOW // 2), by_word)
    return F.when(F.size(words) > WINDOW, let(let(by_window, whole), count)).otherwise(0)


def measure(text: Column) -> Column:
    """A struct of the measurements of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))

    def by_word(pieces: Column) -> Column:
        # One piece more than there are white characters; those between two of them are empty.
        length = F.length(text) - F.size(pieces) + 1
        counts = lambda w: F.struct(F.size(w).alias("n_words"), length.alias("word_chars"), _words_in_repeats(w).alias("n_repeat_words"))
        return let(F.array_remove(pieces, ""), counts)

    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    marks = F.regexp_replace(text, r"[^#*$%&|<>\p{Lu}]+", "")

    def by_mark(marks: Column) -> Column:
        symbols = F.length(F.regexp_replace(marks, r"\p{Lu}+", ""))
        return F.struct(symbols.alias("n_symbols"), (F.length(marks) - symbols).alias("n_capitals"))

    def flat(*parts: Column) -> Column:
        names = (("n_words", "word_chars", "n_repeat_words"), ("n_lines", "n_dup_lines"), ("n_symbols", "n_capitals"))
        columns = {name: part[name] for part, own in zip(parts, names, strict=True) for name in own}
        return F.struct(*(columns[name].cast("long").alias(name) for name in MEASUREMENTS))

    return let(let(F.split(text, SPACE), by_word), lambda w: let(by_line, lambda x: let(let(marks, by_mark), lambda m: flat(w, x, m))))


def ledger(df: DataFrame, text: str = "text", into: str = "ledger") -> DataFrame:
    """The rows with a struct column of the measurements and ``failures``, which has a bit for each failed rule."""

    def judged(m: Column) -> Column:
        failed = (F.when(rule(m), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values()))
        return F.struct(*(m[name].alias(name) for name in MEASUREMENTS), reduce(Column.bitwiseOR, failed).alias("failures"))

    return df.withColumn(into, let(measure(F.col(text)), judged))


def passes(policy: str, ledger: str = "ledger") -> Column:
    """Whether a text passes a policy, by its stored bits."""
    return F.col(ledger)["failures"].bitwiseAND(mask(POLICIES[policy])) == 0


def ablation(df: DataFrame, policy: str, ledger: str = "ledger") -> DataFrame:
    """What each rule of a policy does: texts that fail it, texts that fail no other rule, and texts kept without it.

    Texts are first counted by their failure bits, which leaves at most one
    row for each combination of rules. An empty table gives counts of 0.
    """
    counts = df.groupBy(F.col(ledger)["failures"].bitwiseAND(mask(POLICIES[policy])).alias("failures")).count()
    bits = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).alias("bit")) for rule in POLICIES[policy]))
    rules = df.sparkSession.range(1).select(F.explode(bits).alias("r")).select("r.rule", "r.bit")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    failures, bit = F.col("failures"), F.col("bit")
    # At most 2 ** len(RULES) rows meet len(RULES) rows.
    return (
        rules.join(F.broadcast(counts), F.lit(True), "left")
        .groupBy("rule", "bit")
        .agg(
            total(failures.bitwiseAND(bit) != 0).alias("n_failed"),
            total(failures == bit).alias("n_failed_alone"),
            total(failures.bitwiseOR(bit) == bit).alias("n_kept_without"),
        )
        .orderBy("bit")
        .drop("bit")
    )
