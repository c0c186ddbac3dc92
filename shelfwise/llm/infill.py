"""Fill-in-the-middle training texts: a document's middle moves behind its end.

A text is a row of tokens: a word with the white space before it, or white space at the very end.  Their count is drawn
on for two cuts, which become counted quantifiers of a pattern made for the row.  One match of it splits the text in
prefix, middle and suffix, and its replacement puts the parts in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Possessive, so that matching never goes back over a token, however long the text is.
TOKEN = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
# Where prefix ($1), middle ($2) and suffix ($3) go in each form.
ORDERS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the document's id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row of ``docs``.

    Of all texts ``rate`` percent are rearranged, of these ``suffix_first`` percent in the form ``spm`` (suffix, prefix,
    middle) and the others as ``psm``.  The rest stay as they are (``plain``, without lengths), as do empty texts and texts
    that hold one of the marks.  Null texts count as empty, repeated rows stay, a null id draws like any other value, other
    columns are ignored and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), *[h.alias(f"h{k}") for k, h in enumerate(draws(F.col("doc_id"), seed), 1)])
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(TOKEN)).cast("long"))
    marked = F.greatest(*[F.instr("text", mark) for mark in (PREFIX, SUFFIX, MIDDLE)]) > 0
    form = (F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= rate), "plain")
            .when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm"))
    one, two = F.col("h1") % (F.col("n") + 1), F.col("h2") % (F.col("n") + 1)
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(one, two).alias("a"), F.greatest(one, two).alias("b"))
    pattern = F.format_string(rf"(?s)\A({TOKEN}{{%d}}+)({TOKEN}{{%d}}+)(.*+)", "a", F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "psm", ORDERS["psm"]).otherwise(ORDERS["spm"])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    rows = rows.select("doc_id", "n", "form", output.alias("output"))
    sizes = F.transform(parts("output", "form"), F.length)
    return rows.select("doc_id", "n", "form", sizes[0].cast("long").alias("prefix_chars"), sizes[1].cast("long").alias("middle_chars"), "output")


def parts(output: str, form: str) -> Column:
    """Prefix, middle and suffix of a rearranged text, as an array; null for a plain one.

    No part holds a mark, and a mark cannot arise where a part meets one, so splitting at the marks is exact.
    """
    split = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(F.col(form) != "plain", F.transform(F.array(split), lambda x: F.when(
        F.col(form) == "psm", F.array(x[1], x[3], x[2])).otherwise(F.array(x[2], x[3], x[1])))[0])


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``output`` was made from."""
    return F.coalesce(F.array_join(parts(output, form), ""), F.col(output))
