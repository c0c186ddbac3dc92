"""Brand from a listing title: an ordered whole-word dictionary."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brand dictionary, in match order.  The first entry found as a whole word wins,
# whatever its position in the title.  'Advan' can never win: 'ADVAN' comes
# first and matching ignores case.
BRANDS = [
    "Acer", "Apple", "Asus", "Dell", "HP", "Lenovo", "MSI", "Samsung", "Toshiba",
    "Microsoft", "Sony", "ADVAN", "Zyrex", "Axioo", "Advan", "Xiaomi", "Avita", "Tecno", "Huawei",
    "Infinix", "Jumper", "SPC",
]

# A Legion model number names Lenovo before any dictionary entry is tried.
LEGION_PATTERN = r"(?iU)\bLegion\s*\d"

OTHER = "Other"


def brand_expr(title: Column, brands: Sequence[str] = BRANDS) -> Column:
    """'Lenovo' for Legion models, else the first whole-word dictionary hit, else 'Other'."""
    expr = F.when(title.rlike(LEGION_PATTERN), F.lit("Lenovo"))
    for brand in brands:
        expr = expr.when(title.rlike(r"(?iU)\b" + re.escape(brand) + r"\b"), F.lit(brand))
    return expr.otherwise(F.lit(OTHER))


def brand_sql(column: str = "product_name", brands: Sequence[str] = BRANDS) -> str:
    """The same rule as a DuckDB ``CASE`` expression (word boundaries are ASCII there)."""
    ws = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    parts = [f"WHEN regexp_matches({column}, '(?i)\\bLegion{ws}*\\d') THEN 'Lenovo'"]
    for brand in brands:
        parts.append(f"WHEN regexp_matches({column}, '(?i)\\b{re.escape(brand)}\\b') THEN '{brand}'")
    return "CASE " + " ".join(parts) + f" ELSE '{OTHER}' END"
