"""Quality rules for whole texts, with built-in Spark functions only.

Cleaning works by line: lines that look like menus, page furniture, shouting
or strings of symbols are removed, and a document that loses too much of its
text that way is rejected. Documents with hardly any words, or made of
repeating word sequences, are rejected outright.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
#: Phrases of page furniture; a line holding one is no prose.
FURNITURE = (
    "accept all cookies|add to cart|all cookies|back to top|click here|cookie policy|enable javascript|"
    "forgot your password|log in to|privacy policy|read more|sign up for|skip to content|subscribe to|terms of use"
)
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A document must keep this share of its lines' characters.
KEPT_SHARE = 0.5
#: Longer lines are prose in any case where a rule is about menu entries and notices.
SHORT_LINE = 200
#: Words in a sequence that counts as repeated.
SEQUENCE = 5


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose.

    It fails when a twentieth of its characters are symbols (menus with ``|``
    between entries among them), when it has capitals but no small letter over
    three words or more, or when it is short and either holds a phrase of page
    furniture or has no punctuation over six words or fewer.
    """
    symbols = F.regexp_count(line, F.lit(SYMBOL)) * 20 > F.length(line)
    shouted = ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}.*\s\S+\s+\S")
    bare = ~line.rlike(r"\p{P}|(\S+\s+){6}\S")
    short = F.length(line) <= SHORT_LINE
    return ~(symbols | shouted | (short & (bare | line.rlike(f"(?i){FURNITURE}"))))


def repeated_words(words: Column) -> Column:
    """How many words lie in a sequence of five words that the text holds twice or more.

    Sequences are compared by hash. Sorting (hash, place) pairs brings equal
    ones together; each repeated sequence then covers the words from its place
    up to the next repeated one's, five at most.
    """

    def sequences(hashed: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashed) - SEQUENCE)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashed, i + k) for k in range(SEQUENCE))))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > SEQUENCE, _covered(with_value(hashed, sequences))).otherwise(0)


def _covered(keys: Column) -> Column:
    """Words covered by the repeated ones among the sequences' hashes, which stand in text order."""

    def cover(keys: Column) -> Column:
        pairs = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))

        def same(pair: Column, i: Column, pairs: Column) -> Column:
            return (F.get(pairs, i - 1)["key"] == pair["key"]) | (F.get(pairs, i + 1)["key"] == pair["key"])

        repeated = with_value(
            pairs, lambda p: F.filter(p, lambda pair, i: F.coalesce(same(pair, i, p), F.lit(False)))
        )
        places = F.sort_array(F.transform(repeated, lambda pair: pair["at"]))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("words"), F.lit(-SEQUENCE).alias("last")),
            lambda sofar, at: F.struct(
                (sofar["words"] + F.least(at - sofar["last"], F.lit(SEQUENCE))).alias("words"), at.alias("last")
            ),
            lambda sofar: sofar["words"],
        )

    # Most texts repeat nothing; counting distinct hashes tells without sorting.
    return with_value(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(cover(k)))


def with_value(value: Column, use) -> Column:
    """Compute ``value`` once and pass it to ``use`` as a lambda variable."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measures(text: Column) -> Column:
    """A struct of the measures of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_word = with_value(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    by_line = with_value(
        lines,
        lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"),
            _characters(x).alias("all"),
            _characters(F.filter(x, line_passes)).alias("kept"),
        ),
    )
    longs = {
        "n_words": by_word["n"],
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": by_line["repeated"],
        "n_repeat_words": by_word["repeated"],
        "line_chars": by_line["all"],
        "kept_chars": by_line["kept"],
    }
    return F.struct(*(value.cast("bigint").alias(name) for name, value in longs.items()))


def _characters(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(line))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure and judge every document: one row per input row.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines equal
    to an earlier one, blank lines aside), n_repeat_words, base_failed, kept,
    line_chars and kept_chars (characters of all lines, and of those left
    after removing failed ones). Null and empty texts have no words and are
    rejected; repeated rows are judged alike.
    """
    failed, kept = decisions(F.col("measures"))
    counted = docs.select("doc_id", measures(F.col("text")).alias("measures"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return counted.select(
        "doc_id",
        *(f"measures.{name}" for name in names),
        failed.alias("base_failed"),
        kept.alias("kept"),
        "measures.line_chars",
        "measures.kept_chars",
    )


def decisions(m: Column) -> tuple[Column, Column]:
    """From a text's measures: whether it fails outright, and whether it is kept."""
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    return failed, ~failed & (m["kept_chars"] >= KEPT_SHARE * m["line_chars"])


def keep_prose(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they are and failed lines removed from ``text``.

    Documents with a null or empty text have no words and go. Every row is
    judged by its own text, so repeated rows stay or go together.
    """
    _, kept = decisions(measures(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line_passes(line) | ~line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.where(kept).withColumn("text", F.array_join(lines, "\n"))
