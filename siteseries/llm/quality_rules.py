"""Quality rules: a threshold table compiled into one projection.

Every document gets a handful of counts (words, characters, symbols, stop
words, repeated lines and word windows).  The rules are rows of a table, a ratio of
two counts with its least and greatest value, and compile into one boolean
column, so the whole filter is a single scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import WHITE_SPACE, count_of, words
from .storage import documents

#: Characters that count as symbols, as a regular expression.
SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "was", "for", "on", "are", "by",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "qui", "dans", "est", "par", "pour",
    "der", "die", "das", "und", "zu", "den", "mit", "von", "ist", "nicht", "ein", "auf", "für", "im",
    "el", "los", "las", "del", "y", "se", "por", "con", "no", "una", "su", "para",
)


@dataclass(frozen=True)
class Rule:
    """``least <= part / whole <= most``; a missing bound is open."""

    part: str
    whole: str
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        part, whole = F.col(self.part), F.col(self.whole)
        bounds = [F.lit(True)]
        if self.least is not None:
            bounds.append(part >= F.lit(self.least) * whole)
        if self.most is not None:
            bounds.append(part <= F.lit(self.most) * whole)
        return reduce(Column.__and__, bounds)


#: What a base check asks of any text, before the ratios are looked at.
BASE_RULES = (
    Rule("n_words", "one", least=50),
    Rule("n_repeat_words", "n_words", most=0.5),
)

RULES = (
    Rule("word_chars", "n_words", least=2, most=20),
    Rule("n_symbols", "n_words", most=0.1),
    Rule("n_exclamations", "n_words", most=0.1),
    Rule("n_stop_words", "n_words", least=0.02),
    Rule("n_dup_lines", "n_lines", most=0.5),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words",
          "n_exclamations")


def _repeated_window_words(word_list: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are hashed to 64 bits and sorted, so repeats are neighbours; each
    repeated window then adds the words up to the next one's start.
    """
    def once(value: Column, use) -> Column:  # binds a value, so that it is computed a single time
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def by_value(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def neighbours(windows: Column) -> Column:
        repeated = F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"])
                            | (w["hash"] == F.get(windows, i + 1)["hash"]))
        return F.sort_array(F.transform(repeated, lambda w: w["at"]))

    def listed(hashes: Column, repeated: Column) -> Column:
        places = F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i))
        return F.filter(places, lambda i: i.isNotNull())

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        # a short list of repeated values is looked up directly; a long one is sorted with the positions
        repeated = once(F.sort_array(hashes), lambda s: F.array_distinct(
            F.filter(s, lambda h, i: h == F.get(s, i + 1))))
        return once(repeated, lambda r: F.when(F.size(r) == 0, F.lit(0).cast("long")).otherwise(once(
            F.when(F.size(r) <= 50, listed(hashes, r)).otherwise(once(by_value(hashes), neighbours)), covered)))

    def hashes(ws: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(ws) - 3),
                           lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)))

    return F.when(F.size(word_list) < 4, F.lit(0).cast("long")).otherwise(once(once(word_list, hashes), count))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``COUNTS``; columns of those names are replaced."""
    docs = docs.drop(*(c for c in COUNTS if c != text))
    body = F.coalesce(F.col(text), F.lit(""))
    stop_words = [F.lit(w) for w in STOP_WORDS]
    frame = docs.withColumns({
        "_words": words(F.col(text)),
        "_lines": F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""),
    })
    return frame.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count_of(F.col(text), SYMBOLS),
        "n_exclamations": count_of(F.col(text), "!"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(stop_words))).cast("long"),
        "n_repeat_words": _repeated_window_words(F.col("_words")),
    }).drop("_words", "_lines")


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to every document.

    ``kept`` is false where a base rule or any rule of the table fails.  A NULL or
    empty text has no words and fails the base rules.  No row is dropped; repeated
    rows are judged alike.
    """
    def all_hold(table: tuple[Rule, ...]) -> Column:
        return reduce(Column.__and__, (r.holds() for r in table), F.lit(True))

    counted = with_counts(docs, text).withColumn("one", F.lit(1))
    judged = counted.withColumns({"base_failed": ~all_hold(base), "kept": all_hold(base) & all_hold(rules)})
    return judged.drop("one")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' counts and verdict for every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return apply_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "base_failed", "kept", "n_lines", "n_stop_words", "n_exclamations")
