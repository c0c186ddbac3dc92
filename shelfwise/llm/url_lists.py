"""URL filters judged by the list entries in force when a page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .quality import let


def host_and_path(url: Column) -> Column:
    """``host`` (lower case, without user, port or ``www.``) and ``path`` (without query and fragment) of a URL."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    authority = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    host = F.regexp_replace(F.lower(F.regexp_replace(authority, r"^.*@|:\d*$", "")), r"^www\.|\.$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1), r"^/+|/+$", "")
    return F.struct(host.alias("host"), F.regexp_replace(path, "/+", "/").alias("path"))


def intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals of list entries: ``pattern``, ``action``, ``valid_from``, ``valid_to`` (null: still in force).

    ``changes`` has ``pattern`` (a host, or a host and leading path), ``action`` (``block``, ``allow`` or ``remove``) and
    ``dated_at``.  A change holds until the pattern's next one.  Of changes at one instant the alphabetically last
    stands.  Rows with a null are ignored.
    """
    dated = changes.where("pattern is not null and action is not null and dated_at is not null")
    dated = dated.groupBy("pattern", "dated_at").agg(F.max("action").alias("action"))
    following = F.lead("dated_at").over(Window.partitionBy("pattern").orderBy("dated_at"))
    return dated.select("pattern", "action", F.col("dated_at").alias("valid_from"), following.alias("valid_to")).where(
        "action != 'remove'")


def patterns_for(place: Column, depth: int) -> Column:
    """Every pattern that covers a URL: its host, the domains above it, and its host with up to ``depth`` path parts."""
    labels = F.split(place["host"], r"\.")
    parts = F.filter(F.slice(F.split(place["path"], "/"), 1, max(depth, 1)), lambda x: x != "")
    domains = let(labels, lambda x: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(x) - 1, F.lit(1))), lambda i: F.array_join(F.slice(x, i, F.size(x)), ".")))
    if not depth:
        return domains
    below = let(parts, lambda x: F.when(F.size(x) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(x), F.lit(1))),
        lambda i: F.concat(place["host"], F.lit("/"), F.array_join(F.slice(x, F.lit(1), i), "/")))).otherwise(
        F.array().cast("array<string>")))
    return F.concat(domains, below)


ADDED = ("matched_pattern", "matched_action", "allowed")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every capture with the entry that decided on it: adds ``matched_pattern``, ``matched_action`` and ``allowed``.

    ``captures`` has ``url`` and ``fetched_at`` and may have other columns, which are kept unless they have a name of those added.
    Repeated rows stay and an empty table gives an empty result.  The longest pattern in
    force at the fetch decides; without one, or with a null URL or time, a capture is allowed and the match is null.
    Each pattern has one entry in force at a time, so a capture meets at most one row for each pattern that covers it.
    """
    valid = intervals(changes)
    depth = valid.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    asked = captures.select(F.col("url").alias("asked_url"), F.col("fetched_at").alias("asked_at")).where(
        "asked_url is not null and asked_at is not null").distinct()
    asked = asked.withColumn("pattern", F.explode(let(host_and_path(F.col("asked_url")), lambda p: patterns_for(p, depth))))
    in_force = (F.col("valid_from") <= F.col("asked_at")) & (F.col("valid_to").isNull() | (F.col("asked_at") < F.col("valid_to")))
    best = asked.join(valid, "pattern").where(in_force).groupBy("asked_url", "asked_at").agg(
        F.max(F.struct(F.length("pattern").alias("n"), "pattern", "action")).alias("best"))
    same = (captures["url"] == best["asked_url"]) & (captures["fetched_at"] == best["asked_at"])
    return captures.join(best, same, "left").select(
        *[captures[c] for c in captures.columns if c not in ADDED], F.col("best.pattern").alias("matched_pattern"),
        F.col("best.action").alias("matched_action"), F.coalesce(F.col("best.action") != "block", F.lit(True)).alias("allowed"))
