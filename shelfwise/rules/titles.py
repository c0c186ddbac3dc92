"""Hardware named in a listing title, by the way makers write their part names.

A part family is a pattern for its model name and a template for the result.  Each attribute is one native column
expression; categories are read off the finished part names.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern over the lower-case title; result with numbered places for its groups, which are written in capitals.
PROCESSORS = [
    (r"\bultra ([5-9]) ?-?(\d{3}[a-z]{0,2})\b", "Intel Core Ultra {1} {2}"),
    (r"\bi([3579])[ -]?(\d{4,5}[a-z]{0,2}\d?)\b", "Intel Core i{1}-{2}"),
    (r"\bcore ([3579]) (\d{3}[a-z])\b", "Intel Core {1} {2}"),
    (r"\bryzen ai (\d|max\+?) ?(?:pro )?(?:hx )?(\d{3})\b", "AMD Ryzen AI {1} {2}"),
    (r"\bryzen ?([3579]) ?-?(pro )?(\d{3,4}[a-z]{0,2})\b", "AMD Ryzen {1} {2}{3}"),
    (r"\bathlon (silver |gold )?(\d{3,4}[a-z]?)\b", "AMD Athlon {1}{2}"),
    (r"\bceleron ?(n?\d{4}[a-z]?)\b", "Intel Celeron {1}"),
    (r"\bpentium (silver |gold )?(n?\d{4}[a-z]?)\b", "Intel Pentium {1}{2}"),
    (r"\bxeon ([we]?-?\d{4,5}[a-z]?)\b", "Intel Xeon {1}"),
    (r"\b(?:intel|processor|prosesor) (n\d{2,3})\b", "Intel Processor {1}"),
    (r"\b(?:macbook|apple|imac)\b.*\b(m[1-5])( pro| max| ultra)?\b", "Apple {1}{2}"),
    (r"\bsnapdragon (x elite|x plus|x|8cx|7c)\b", "Snapdragon {1}"),
    (r"\bmicrosoft (sq[123])\b", "Microsoft {1}"),
    (r"\b(?:amd )?(a\d{1,2}-\d{4}[a-z]?)\b", "AMD {1}"),
    (r"\bi([3579])\b", "Intel Core i{1}"),
    (r"\bryzen ?([3579])\b", "AMD Ryzen {1}"),
    (r"\bceleron\b", "Intel Celeron"),
    (r"\bpentium\b", "Intel Pentium"),
]
PROCESSOR_FAMILY = (r"^(Intel Core Ultra \d|Intel Core i?\d|Intel (?:Celeron|Pentium|Xeon|Processor)|AMD Ryzen AI|"
                    r"AMD Ryzen \d|AMD Athlon|AMD A\d*|Apple M\d|Snapdragon|Microsoft SQ)")

GRAPHICS = [
    (r"\b(rtx|gtx|gt|mx) ?-?(\d{3,4}m?)( ?ti| super)?\b", "NVIDIA GeForce {1} {2} {3}"),
    (r"\bgeforce (\d{3,4}mx?)\b", "NVIDIA GeForce {1}"),
    (r"\b(?:quadro|rtx) ([atp]\d{3,4})\b", "NVIDIA RTX {1}"),
    (r"\bquadro\b", "NVIDIA Quadro"),
    (r"\brx ?-?(\d{3,4}[a-z]{0,2})\b", "AMD Radeon RX {1}"),
    (r"\bradeon (\d{3}m)\b", "AMD Radeon {1}"),
    (r"\b(?:radeon|vega)\b", "AMD Radeon Graphics"),
    (r"\barc (a\d{3}m)\b", "Intel Arc {1}"),
    (r"\bintel arc\b|\barc graphics\b", "Intel Arc Graphics"),
    (r"\biris xe\b", "Intel Iris Xe Graphics"),
    (r"\b(u?hd) graphics\b", "Intel {1} Graphics"),
    (r"\badreno\b", "Qualcomm Adreno"),
    (r"\b(\d{1,2})[ -]core gpu\b", "Apple {1}-Core GPU"),
    (r"\bintegrated graphics\b", "Integrated Graphics"),
]
GPU_CATEGORIES = [
    "NVIDIA GeForce RTX", "NVIDIA GeForce GTX", "NVIDIA GeForce MX", "NVIDIA GeForce GT", "NVIDIA Workstation", "AMD Radeon RX",
    "AMD Integrated Graphics", "Intel Arc", "Intel Integrated Graphics", "Apple GPU", "Qualcomm Adreno", "Integrated Graphics",
    "Other GPU",
]

# Product lines, as their makers write them.
LINES = [
    "Vivobook", "Vivobook Go", "Vivobook S", "Vivobook Pro", "Zenbook", "Zenbook Duo", "ROG Strix", "ROG Zephyrus", "ROG Flow",
    "TUF Gaming", "ExpertBook", "ProArt", "Chromebook", "Pavilion", "Pavilion Aero", "Pavilion Gaming", "OMEN", "Victus", "Envy",
    "Spectre", "OmniBook", "EliteBook", "ProBook", "ZBook", "HP 14s", "HP 15s", "HP 14", "HP 15", "HP 240", "HP 250", "IdeaPad", "IdeaPad Slim",
    "IdeaPad Gaming", "IdeaPad Flex", "ThinkPad", "ThinkBook", "Yoga", "Yoga Slim", "Legion", "LOQ", "Lenovo V14", "Lenovo V15",
    "Aspire", "Aspire Lite", "Swift", "Swift Go", "Nitro", "Nitro V", "Predator", "Predator Helios", "TravelMate", "Extensa",
    "Spin", "Inspiron", "Latitude", "Vostro", "XPS", "Precision", "Alienware", "MSI Thin", "Katana", "Prestige", "MSI Modern",
    "Cyborg", "MSI Sword", "Raider", "MSI Stealth", "MSI Vector", "MSI Titan", "MSI Summit", "MSI Pulse", "MSI Bravo",
    "MacBook Air", "MacBook Pro", "Surface Laptop", "Surface Laptop Go", "Surface Pro", "Surface Go", "Galaxy Book", "Galaxy Book3", "Galaxy Book4", "Pongo",
    "MyBook", "MyBook Hype", "Workpro", "Workplus", "Soulmate", "Pixelwar", "Liber", "MateBook", "RedmiBook", "INBook", "EZbook",
    "Megabook", "Zyrex Sky", "Dynabook", "Satellite", "VAIO", "Zero Book",
]

DRIVE = r"(?:ssd|hdd|nvme|emmc|ufs|harddisk|m\.2)"
MEMORY = r"(?:ram|(?:lp)?ddr)"
SIZE = r"\d{1,4} ?[gt]b"


def plain(title: Column) -> Column:
    """Lower case, with every run of white space as one space."""
    return F.lower(F.trim(F.regexp_replace(title, r"(?U)[\s\p{Z}]+", " ")))


def first_part(text: Column, families: list[tuple[str, str]], unknown: str) -> Column:
    """The name of the first family in the list that ``text`` mentions."""
    found = F.when(F.lit(False), "")
    for pattern, template in families:
        pieces = [F.upper(F.regexp_extract(text, pattern, int(p))) if p.isdigit() else F.lit(p)
                  for p in re.split(r"\{(\d)\}", template) if p]
        found = found.when(text.rlike(pattern), F.concat(*pieces))
    found = F.trim(F.regexp_replace(found, " +", " "))
    for word in ("Silver", "Gold", "Elite", "Plus", "Pro", "Max", "Ultra", "Ti", "Super"):
        found = F.regexp_replace(found, rf"\b{word.upper()}\b", word)
    return F.coalesce(found, F.lit(unknown))


def processor(text: Column) -> Column:
    return first_part(text, PROCESSORS, "Unknown Processor")


def processor_category(name: Column) -> Column:
    """Maker, family and tier of a processor name."""
    family = F.regexp_extract(name, PROCESSOR_FAMILY, 1)
    return F.when(family == "", "Unknown Category").otherwise(family)


def graphics(text: Column) -> Column:
    return first_part(text, GRAPHICS, "Unknown Graphics")


def graphics_category(name: Column) -> Column:
    """One of ``GPU_CATEGORIES`` for a graphics name."""
    built_in = F.when(name.startswith("Intel"), "Intel Integrated Graphics").when(
        name.startswith("AMD"), "AMD Integrated Graphics").when(name.startswith("Apple"), "Apple GPU").when(
        name.startswith("NVIDIA"), "NVIDIA Workstation")
    found = F.when(F.lit(False), "")
    for category in GPU_CATEGORIES[:-1]:
        found = found.when(name.rlike(rf"^{category}\b"), category)
    return F.coalesce(found, built_in, F.lit(GPU_CATEGORIES[-1]))


def series(text: Column) -> Column:
    """The product line named first; of lines that begin alike, the longest."""
    names = sorted(LINES, key=lambda x: (-len(x), x))
    known = F.expr("map(" + ", ".join(f"'{name.lower()}', '{name}'" for name in names) + ")")
    return F.coalesce(known[F.regexp_extract(text, r"\b(" + "|".join(map(re.escape, map(str.lower, names))) + r")\b", 1)], F.lit("Unknown"))


def without_drives(text: Column) -> Column:
    """The title without drive sizes and without the memory of graphics cards."""
    rest = F.regexp_replace(text, rf"{DRIVE}[ :-]*{SIZE}(?! ?{MEMORY})", " ")
    rest = F.regexp_replace(rest, rf"\b{SIZE}[ -]*{DRIVE}", " ")
    return F.regexp_replace(rest, r"\b(?:rtx|gtx|gt|mx|rx) ?-?\d{3,4}[a-z]*(?: ti| super)? \d{1,2} ?gb\b", " ")


def memory(text: Column) -> Column:
    """Installed RAM such as ``16GB``; two modules of 8 GB count as 16."""
    # Inside transform() the drives are taken out once, not again for every pattern.
    return F.transform(F.array(without_drives(text)), memory_size)[0]


def memory_size(rest: Column) -> Column:
    """RAM named in a title that holds no drives."""
    def number(pattern: str, group: int = 1) -> Column:
        # Only digits are cast: a failed cast costs more than all of the patterns.
        return F.nullif(F.regexp_extract(rest, pattern, group), F.lit("")).cast("int")

    modules = r"\b([24]) ?x ?(\d{1,2}) ?gb\b"
    size = F.coalesce(number(modules) * number(modules, 2), number(r"\bram[ :-]*(\d{1,3}) ?gb\b"),
                      number(rf"\b(\d{{1,3}}) ?gb ?{MEMORY}"),
                      number(r"\b(2|3|4|6|8|12|16|18|20|24|32|36|40|48|64|96|128) ?gb\b"))
    return F.when(size > 0, F.concat(size.cast("string"), F.lit("GB"))).otherwise("Unknown RAM")


def storage(text: Column) -> Column:
    """The largest drive, such as ``512GB`` or ``1TB``.  Sizes from 128 GB on are drives even when not called so."""
    named = F.concat(
        F.regexp_extract_all(text, F.lit(rf"{DRIVE}[ :-]*({SIZE})(?! ?{MEMORY})"), F.lit(1)),
        F.regexp_extract_all(text, F.lit(rf"\b({SIZE})[ -]*{DRIVE}(?![ :-]*{SIZE})"), F.lit(1)),
        F.regexp_extract_all(text, F.lit(rf"\b(\d ?tb|(?:128|240|250|256|480|500|512|1000|1024) ?gb)\b(?! ?{MEMORY})"), F.lit(1)))

    def sized(x: Column) -> Column:
        n = F.regexp_extract(x, r"^(\d+)", 1).cast("int")
        return F.struct((n * F.when(x.endswith("tb"), 1024).otherwise(1)).alias("gb"), F.upper(F.replace(x, F.lit(" "))).alias("name"))

    return F.coalesce(F.array_max(F.transform(named, sized))["name"], F.lit("Unknown Storage"))


def display(text: Column) -> Column:
    """Screen diagonal such as ``15.6"``: a size with an inch mark, else one with a decimal, else a bare size after a name."""
    size = F.coalesce(*[F.nullif(F.regexp_extract(text, p, 1), F.lit("")) for p in (
        r"""\b(1\d(?:[.,]\d)?) ?-?(?:["”“″\x{93}\x{94}]|''|’’|inch|inci|in\b)""",
        r"\b(1\d[.,]\d)\b(?! ?[gt]b)",
        r"[a-z] (1[1-8])\b(?<!(?:windows|win|gen|core|rx|ai) 1\d)(?! ?(?:[gt]b|th|gen|core|jam|bulan|inch))")])
    return F.coalesce(F.concat(F.regexp_replace(F.replace(size, F.lit(","), F.lit(".")), r"\.0$", ""), F.lit('"')), F.lit("Unknown"))
