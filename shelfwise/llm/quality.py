"""Line-first cleaning of texts.

Rules judge each line by its punctuation and by signs of navigation and boilerplate.  Failing lines are removed, and
documents that lose too much of their text are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
WINDOW = 8
# Phrases that mark page furniture when they make up much of a line.
BOILERPLATE = (
    "cookie", "privacy policy", "terms of use", "terms of service", "all rights reserved", "enable javascript", "sign in",
    "log in", "subscribe", "newsletter", "click here", "read more", "share on", "follow us", "powered by", "skip to content",
)
# A line with a boilerplate phrase fails up to this many words.
FURNITURE_WORDS = 15


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_figures(text: Column) -> dict[str, Column]:
    """Base figures of a text without nulls; ``words`` is an array of its words."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    with_words = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return {
        "words": words,
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that the text holds twice or more, the first included.

    Windows are compared by 64-bit hash.  Most texts repeat none and stop after one look.
    """
    n = F.size(words)
    hashes = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), F.greatest(n - WINDOW + 1, F.lit(1))),
                                             lambda i: F.xxhash64(F.slice(words, i, WINDOW)))).otherwise(
        F.array().cast("array<bigint>"))

    def covered(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))).cast("long")


def line_fails(line: Column) -> Column:
    """Whether a line with words is page furniture rather than prose.

    It fails when it is short and ends without punctuation, when symbols or menu bars stand at many of its words, when
    most words shout with exclamation marks, or when it is short and holds a boilerplate phrase.
    """
    words = F.length(F.regexp_replace(F.btrim(line, F.lit(SPACES)), r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w"))
    marks = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    shouts = F.length(line) - F.length(F.translate(line, "!", ""))
    unfinished = ~F.substring(F.rtrim(line), -1, 1).isin(*".!?…:;,\"'”’»)]。！？")
    furniture = F.lower(line).rlike("|".join(BOILERPLATE))
    return let(words, lambda n: ((n < 5) & unfinished) | (marks * 5 > n) | (shouts > n) | ((n <= FURNITURE_WORDS) & furniture))


def judge(docs: DataFrame, least_words: int = 20, most_repeated: int = 30, most_lost: float = 0.5) -> DataFrame:
    """Figures, cleaned text and verdict for every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``
    (too few words, or over ``most_repeated`` percent of them
    inside repeated windows), ``kept`` and ``clean_text`` (the lines that passed).  A document
    is kept unless it failed the base rules or its failing lines hold more than ``most_lost`` of its characters.  Null
    texts count as empty, repeated rows stay, other columns are ignored and an empty table gives an empty result.
    """
    text = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    figures = text_figures(F.col("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: (F.btrim(x, F.lit(SPACES)) == "") | ~line_fails(x))
    rows = text.select("doc_id", "text", *[c.alias(k) for k, c in figures.items()],
                       F.array_join(lines, "\n").alias("clean_text"))
    rows = rows.select("*", F.size("words").cast("long").alias("n_words"), repeated_words(F.col("words")).alias("n_repeat_words"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    kept = ~failed & (F.length("clean_text") >= (1 - most_lost) * F.length("text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), kept.alias("kept"), "clean_text")
