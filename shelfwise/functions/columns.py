"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python function applied per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: the characters Python's ``str.isspace`` accepts.  Spelled
# with ``\x{..}`` escapes, which both Java regular expressions and RE2 read.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
# White space other than the plain space, for Java only: printable ASCII, most of any title, is ruled out first.
_RARE_SPACE = r"[\x00-\x1F\x7F-\x{10FFFF}&&" + WHITESPACE_CLASS.replace(r"\r ", r"\r") + "]"
# Runs of white space that aren't one plain space already.
_UNEVEN_RUN = f" (?: |{_RARE_SPACE})+|{_RARE_SPACE}(?: |{_RARE_SPACE})*"
# Everything but ASCII letters, digits and spaces.  Written as ranges because Java matches a negated class
# (``[^0-9a-zA-Z ]``) about ten times slower.
PUNCTUATION_RUN = r"[\x00-\x1F!-/:-@\[-`{-\x{10FFFF}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Collapse every whitespace run to one space and trim; null stays null."""
    return F.trim(F.regexp_replace(_col(c), _UNEVEN_RUN, " "))


def is_blank(c: Column | str) -> Column:
    """True for null titles and titles that are empty after clean_text."""
    return F.coalesce(~_col(c).rlike("[^" + WHITESPACE_CLASS[1:]), F.lit(True))


def parse_price(c: Column | str) -> Column:
    """Keep the digits of a price text and read them as an integer; no digit gives null."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("decimal(38,0)").try_cast("bigint"))


def dedupe_key(c: Column | str) -> Column:
    """Crawl de-duplication key: lower-case, collapsed, trimmed; null gives ''."""
    return F.coalesce(clean_text(F.lower(_col(c))), F.lit(""))


def normalized_title(c: Column | str) -> Column:
    """The text a product key is hashed from: dedupe_key with all but ASCII letters, digits and spaces removed."""
    return F.regexp_replace(dedupe_key(c), PUNCTUATION_RUN, "")


def product_hash(c: Column | str) -> Column:
    """Business key of a product: lower-hex SHA-256 of its normalised title."""
    return F.sha2(normalized_title(c), 256)


def short_hash(c: Column | str) -> Column:
    """First ten hex digits of SHA-1, for compact display keys."""
    return F.substring(F.sha1(_col(c).cast("string")), 1, 10)


def price_in_millions(c: Column | str) -> Column:
    """Price in millions to three decimals, halves to even as NumPy rounds (scale, rint, unscale)."""
    return F.rint(_col(c).cast("double") / F.lit(1e6) * F.lit(1000.0)) / F.lit(1000.0)


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, leaving inner runs as they are."""
    return F.regexp_replace(_col(c), "^" + WHITESPACE_RUN + "|" + WHITESPACE_RUN + "$", "")


def coerce_price(c: Column | str) -> Column:
    """Read a price as a decimal number cut toward zero; unreadable, empty or null gives 0."""
    number = trim_whitespace(_col(c).cast("string")).try_cast("decimal(38,18)")
    return F.coalesce(number.try_cast("bigint"), F.lit(0).cast("bigint"))


def coerce_time(c: Column | str, default: Column) -> Column:
    """Read a time; unreadable or null gives ``default``."""
    value = _col(c)
    return F.coalesce(F.try_to_timestamp(value.cast("string")), default)


def ram_gb(c: Column | str) -> Column:
    """'16GB' gives 16; anything else gives null."""
    return F.regexp_extract(_col(c), r"^(\d+)\s*GB$", 1).try_cast("int")


def format_millions(c: Column | str) -> Column:
    """'12.35M': price in millions with two decimals."""
    return F.concat(F.format_number(_col(c), 2), F.lit("M"))


def format_rupiah(c: Column | str) -> Column:
    """'Rp 12,350,000': whole rupiah with thousands separators."""
    return F.concat(F.lit("Rp "), F.format_number(_col(c).cast("double"), 0))


def utc_text(c: Column | str, pattern: str) -> Column:
    """A timestamp rendered with ``pattern`` as UTC wall-clock time, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(c), F.current_timezone()), pattern)


def format_iso(c: Column | str) -> Column:
    """ISO-8601 UTC time to the second: 2025-11-24T21:38:00+00:00."""
    return utc_text(c, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")


def format_long_date(c: Column | str) -> Column:
    """'05 December 2025'; null gives 'Unknown Date'; unparseable text is passed through."""
    value = _col(c)
    parsed = F.try_to_timestamp(value.cast("string"))
    return (F.when(value.isNull(), F.lit("Unknown Date"))
            .when(parsed.isNotNull(), utc_text(parsed, "dd MMMM yyyy"))
            .otherwise(value.cast("string")))


def abbreviate(c: Column | str, width: int) -> Column:
    """First ``width`` characters plus '...' when the text is longer."""
    value = _col(c)
    return F.when(F.length(value) > width, F.concat(F.substring(value, 1, width), F.lit("..."))).otherwise(value)


def token_text(c: Column | str) -> Column:
    """Lower-case; everything but letters, digits and hyphens becomes a space; runs collapsed."""
    spaced = F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9\-]", " ")
    return F.trim(F.regexp_replace(spaced, r" +", " "))


def phrase_pattern(c: Column | str) -> Column:
    """'yoga 7' gives '\\byoga\\s+7\\b', a pattern matching the phrase with any spacing."""
    words = F.split(_col(c), " ")
    return F.concat(F.lit(r"\b"), F.array_join(words, r"\s+"), F.lit(r"\b"))


def log_price(c: Column | str, member: str = "old") -> Column:
    """Price of a change payload: ``member`` ('old' or 'new') of a nested price_raw, else the flat value, else 0.

    The payload is parsed as strict JSON (single quotes are not JSON).  Numbers
    are cut toward zero; strings lose ',', '.', 'Rp' and whitespace and are read
    as integers.  Invalid text, a missing key, JSON null or an unreadable string give 0.
    """
    parsed = F.try_parse_json(_col(c))
    top = F.try_variant_get(parsed, "$.price_raw", "variant")
    top_is_object = F.coalesce(F.schema_of_variant(top).startswith("OBJECT"), F.lit(False))
    value = F.when(top_is_object, F.try_variant_get(top, f"$.{member}", "variant")).otherwise(top)
    kind = F.schema_of_variant(value)
    as_number = F.try_variant_get(value, "$", "decimal(38,18)").try_cast("bigint")
    text = F.regexp_replace(F.try_variant_get(value, "$", "string"), r"[,.]|Rp|" + WHITESPACE_CLASS, "")
    as_string = F.when(text != "", text.try_cast("decimal(38,0)").try_cast("bigint"))
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    result = F.when(kind == "STRING", as_string).when(numeric, as_number)
    return F.coalesce(result, F.lit(0).cast("bigint"))


# ---------------------------------------------------------------- the same steps in DuckDB SQL
# Fragments with a ``{c}`` placeholder for the column, used by the reference SQL
# that tests state expected results with.

SQL_CLEAN_TEXT = "trim(regexp_replace({c}, '" + WHITESPACE_RUN + "', ' ', 'g'))"
SQL_IS_BLANK = "coalesce(" + SQL_CLEAN_TEXT + " = '', true)"
SQL_DEDUPE_KEY = "coalesce(" + SQL_CLEAN_TEXT.replace("{c}", "lower({c})") + ", '')"
SQL_PRODUCT_HASH = "sha256(regexp_replace(" + SQL_DEDUPE_KEY + ", '[^0-9a-zA-Z ]', '', 'g'))"
SQL_PRICE_IN_MILLIONS = "(round_even(CAST({c} AS DOUBLE) / 1e6 * 1000.0, 0) / 1000.0)"


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
