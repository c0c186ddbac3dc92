"""The versioned catalogue: snapshots, the SCD2 merge, runs and replays.

A catalogue is a log.  Each run adds files under one root folder and never changes earlier ones:

``changes/``  one row per product key that a run changed: the version it closed and the one it opened
``ledger/``   one row per run, written last: the commit marker
``open/``     all open versions after a run, saved from time to time
``withdrawn/`` crawls taken back out, which are never merged again

What a run writes grows with its changes.  The open versions are the newest saved ones with the later changes applied;
they are saved again when more changes have piled up than twice the open versions.

A ledger row names the run that it follows.  The catalogue is the chain of runs that ends with the newest one, so going
back to an earlier run is one more ledger row, and a run that dies half way is invisible.  A catalogue has one writer at a
time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from ..operators.dedup import conform_schema, crawl_keyed, latest_keyed, number_rows
from ..operators.enrich import enrich_listings
from ..session import finished_tables, fingerprint, written_once
from ..sources.growing import content_texts, crawl_sums

DEFAULT_RUN_AT = "2025-10-31T00:00:00Z"
VANISHED_NOTE = "missing from this crawl"
# Columns compared between the open version and the snapshot row.
TRACKED_COLUMNS = ["product_name", *schemas.ATTRIBUTE_COLUMNS, "price_raw"]
# Events are numbered in this class order, then by key.
EVENT_ORDER = {"discontinued": 0, "new": 1, "price_update": 2, "attribute_update": 3}
CHANGE_COUNTERS = ("new_products", "price_updates", "attribute_updates", "discontinued")
# Open versions are saved once this many times as many changes have been logged since they were saved last.
SAVE_AFTER = 2


def ts(value: str | Column) -> Column:
    """A timestamp literal from ISO text (``Z`` or an offset allowed)."""
    return value if isinstance(value, Column) else F.to_timestamp(F.lit(value))


# ---------------------------------------------------------------- snapshots


def input_counters(keyed: DataFrame) -> DataFrame:
    """rows_input, distinct_keys and listings (keys with a title) from keyed groups (per crawl when a ``scraped_at`` column is present)."""
    group = ["scraped_at"] if "scraped_at" in keyed.columns else []
    return keyed.groupBy(*group).agg(F.sum("key_rows").cast("bigint").alias("rows_input"),
                                     F.count(F.lit(1)).alias("distinct_keys"),
                                     F.count_if(~F.col("blank")).alias("listings"))


def open_versions(snapshot: DataFrame, run_at: str | Column) -> DataFrame:
    """Versions opened by a run for every snapshot row."""
    return snapshot.select(
        *[F.col(c) for c in ("raw_id", "product_hash", "product_name", *schemas.ATTRIBUTE_COLUMNS,
                              "price_raw", "price_in_millions")],
        ts(run_at).alias("processed_at"), ts(run_at).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(1).alias("is_active"),
    )


def empty_versions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.VERSION)


# ---------------------------------------------------------------- the merge


def new_products(snapshot: DataFrame, active: DataFrame, key: str = "product_hash") -> DataFrame:
    """Snapshot rows whose key has no open version."""
    return snapshot.join(active.select(key), key, "left_anti")


def discontinued_products(active: DataFrame, snapshot: DataFrame, key: str = "product_hash") -> DataFrame:
    """Open versions whose key is missing from the snapshot."""
    return active.join(snapshot.select(key), key, "left_anti")


def key_difference(active: DataFrame, snapshot: DataFrame, key: str = "product_hash") -> DataFrame:
    """Distinct open keys that the snapshot lacks."""
    return active.select(key).subtract(snapshot.select(key))


def classify(active: DataFrame, snapshot: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """Full outer join of open versions and snapshot rows, with each key's change class.

    Columns compare as trimmed, case-sensitive, null-safe text.  Only the price
    differing is a price update; anything else differing is an attribute update.
    """
    a = active.select("product_hash", F.struct(*[F.col(c) for c in schemas.VERSION_COLUMNS]).alias("a"))
    s = snapshot.select("product_hash", F.struct(*[F.col(c) for c in schemas.VERSION_COLUMNS]).alias("s"))
    return with_change_class(a.join(s, "product_hash", "full_outer"), tracked).select(
        "product_hash", "a", "s", "change_class", "details_json")


def differing(a: str, s: str, tracked: Sequence[str]) -> dict[str, Column]:
    """For each tracked column whether the versions in the struct columns ``a`` and ``s`` differ in it."""
    def norm(side: str, c: str) -> Column:
        return F.trim(F.col(f"{side}.{c}").cast("string"))

    return {c: ~norm(a, c).eqNullSafe(norm(s, c)) for c in tracked}


def with_change_class(pairs: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """Add the change class and its details to pairs of an open version ``a`` and a snapshot row ``s``, one of them maybe null."""
    differs = differing("a", "s", tracked)
    no = F.lit(False)
    change_class = (F.when(F.col("a").isNull(), F.lit("new"))
                    .when(F.col("s").isNull(), F.lit("discontinued"))
                    .when(reduce(Column.__or__, [d for c, d in differs.items() if c != "price_raw"], no), F.lit("attribute_update"))
                    .when(differs.get("price_raw", no), F.lit("price_update"))
                    .otherwise(F.lit("unchanged")))
    entries = [F.when(d, F.concat(F.lit(json.dumps(c) + ":"),
                                  F.to_json(F.struct(F.col(f"a.{c}").alias("old"), F.col(f"s.{c}").alias("new")),
                                            {"ignoreNullFields": "false"})))
               for c, d in differs.items()]
    diff_json = F.concat(F.lit("{"), F.concat_ws(",", *entries), F.lit("}"))
    found = F.col("change_class")
    details = (F.when(found == "new", F.to_json(F.struct(F.col("s.price_raw").alias("price_raw"))))
               .when(found == "discontinued", F.lit(json.dumps({"note": VANISHED_NOTE}, separators=(",", ":"))))
               .when(found.isin("price_update", "attribute_update"), diff_json))
    return pairs.withColumn("change_class", change_class).withColumn("details_json", details)


def successive_changes(active: DataFrame, snapshots: DataFrame, steps: int, tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """The changes of several runs, found in one pass over the product keys.

    ``snapshots`` holds the versions that each crawl would open, with the crawl's place ``step`` (1 to ``steps``).  Gives what
    merging them one after the other into ``active`` finds: pairs of open version ``a`` and snapshot row ``s`` by ``step``.
    A version equal to the one before it in all tracked columns also equals the version that is still open.
    """
    version = F.struct(*[c for c in schemas.VERSION_COLUMNS if c != "product_hash"]).alias("s")
    rows = active.select("product_hash", F.lit(0).alias("step"), version).unionByName(snapshots.select("product_hash", "step", version))
    history = Window.partitionBy("product_hash").orderBy("step")
    rows = rows.withColumns({"before": F.lag(F.struct("step", "s")).over(history), "next_step": F.lead("step").over(history)})
    stays = F.coalesce(F.col("before.step") == F.col("step") - 1, F.lit(False))
    changed = reduce(Column.__or__, differing("before.s", "s", tracked).values())
    gone = (F.col("step") < steps) & (F.col("next_step").isNull() | (F.col("next_step") > F.col("step") + 1))
    rows = rows.select("product_hash", "step", "s", stays.alias("stays"), (~stays | changed).alias("opens"), gone.alias("gone"))
    # Rows that repeat the version before them change nothing, and most rows do.
    rows = rows.where("opens or gone")
    opened = F.when(F.col("opens"), F.col("s"))
    rows = rows.withColumn("a", F.last(opened, ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1)))
    change = F.when(F.col("opens") & (F.col("step") > 0), F.struct("step", F.when(F.col("stays"), F.col("a")).alias("a"), "s"))
    end = F.when(F.col("gone"), F.struct((F.col("step") + 1).alias("step"), F.when(F.col("opens"), F.col("s")).otherwise(F.col("a")).alias("a"),
                                         F.when(F.lit(False), F.col("s")).alias("s")))
    return rows.select("product_hash", F.explode(F.array(change, end)).alias("found")).where("found is not null").select(
        "product_hash", "found.*")


def logged_changes(classified: DataFrame, run_id: int | Column, run_at: str | Column) -> DataFrame:
    """The rows a run adds to the log: changed keys with the version closed (``old``) and the version opened (``new``)."""
    at, none = ts(run_at), F.lit(None).cast("timestamp")

    def version(side: str, changed: dict[str, Column]) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(*[changed.get(c, F.col(f"{side}.{c}")).alias(c)
                                                          for c in schemas.VERSION_COLUMNS]))

    key = {"product_hash": F.col("product_hash")}
    closed = version("a", key | {"valid_to": at, "is_active": F.lit(0)})
    opened = version("s", key | {"processed_at": at, "valid_from": at, "valid_to": none, "is_active": F.lit(1)})
    return classified.where(F.col("change_class") != "unchanged").select(
        F.lit(run_id).cast("bigint").alias("run_id"), at.alias("run_at"), "product_hash", "change_class", "details_json",
        closed.alias("old"), opened.alias("new"))


def event_rows(changes: DataFrame) -> DataFrame:
    """One event per changed key, from logged changes."""
    return changes.where(F.col("change_class").isNotNull()).select(
        "run_id", "product_hash", F.col("change_class").alias("change_type"), "details_json",
        F.col("run_at").alias("changed_at"), F.col("old.product_name").alias("old_name"),
        F.col("new.product_name").alias("new_name"), F.col("old.price_raw").alias("old_price_raw"),
        F.col("new.price_raw").alias("new_price_raw"))


def number_events(events: DataFrame) -> DataFrame:
    """Add ``id``, counted from 1 in order of run, change class and key; later runs leave earlier ids as they are."""
    order = F.create_map(*[x for k, v in EVENT_ORDER.items() for x in (F.lit(k), F.lit(v))])
    part = F.format_string("%019d%d%s", "run_id", order[F.col("change_type")], F.left("product_hash", F.lit(3)))
    numbered = number_rows(events.withColumn("_part", part), "_part", ["product_hash"])
    return numbered.select(*[f.name for f in schemas.CHANGE_EVENT.fields])


def run_counters(changes: DataFrame) -> DataFrame:
    """Counts of each change class: one row per run."""
    cls = F.col("change_class")
    return changes.groupBy("run_id").agg(
        F.count_if(cls == "new").alias("new_products"),
        F.count_if(cls == "price_update").alias("price_updates"),
        F.count_if(cls == "attribute_update").alias("attribute_updates"),
        F.count_if(cls == "discontinued").alias("discontinued"),
    )


def repair_active(active: DataFrame, run_at: str | Column) -> tuple[DataFrame, DataFrame]:
    """Where a key has several open versions keep the newest; return (kept, closed).

    The newest is the one with the latest ``valid_from``, then the largest ``raw_id``, then the largest value of the other
    columns; of versions equal in all columns one stays and none is closed.  Written as an aggregate so a key with many
    open rows is not sorted in one task.
    """
    order = ["valid_from", "raw_id", *[c for c in schemas.VERSION_COLUMNS if c not in ("valid_from", "raw_id")]]
    version = F.struct(*order)
    newest = active.groupBy("product_hash").agg(F.max(version).alias("_best"))
    kept = newest.select(*[F.col(f"_best.{c}").alias(c) for c in schemas.VERSION_COLUMNS])
    marked = active.select(*schemas.VERSION_COLUMNS).distinct().join(newest, "product_hash")
    closed = marked.where(version != F.col("_best")).select(*schemas.VERSION_COLUMNS).withColumns(
        {"valid_to": ts(run_at), "is_active": F.lit(0)})
    return kept, closed


# ---------------------------------------------------------------- the store


@dataclass
class RunResult:
    """What a catalogue run reports back."""

    status: str
    run_id: int | None
    run_at: str
    rows_input: int
    counters: dict = field(default_factory=dict)
    skipped: bool = False

    def as_dict(self) -> dict:
        return {"status": self.status, "rows_input": self.rows_input, "meta_run_id": self.run_id,
                "run_at": self.run_at, **self.counters}


@dataclass
class Snapshot:
    """One enriched row per product key of a crawl, and what is known of the rows it was made from."""

    rows: DataFrame
    run_at: str
    rows_input: int
    distinct_keys: int
    listings: int
    # Identity of the crawl's input rows; a run is repeated when it no longer holds.
    content: str | None = None
    # Where ``rows`` are stored, if they are.
    stored_at: str | None = None


VERSION_TYPE = schemas.VERSION.simpleString()
CHANGE_SCHEMA = ("run_id bigint, run_at timestamp, product_hash string, change_class string, details_json string, "
                 f"old {VERSION_TYPE}, new {VERSION_TYPE}")
LEDGER_SCHEMA = ("run_id bigint, run_at timestamp, input_db string, rows_input bigint, stats_json string, "
                 "follows bigint, content string, changes string, snapshot string")


class CatalogStore:
    """A versioned catalogue kept as a log of Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- reading committed state

    def _entries(self) -> dict[int, dict]:
        """All ledger rows by run id; runs number in the thousands at most."""
        names = finished_tables(self.spark, self.path("ledger"))
        if not names:
            return {}
        rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(*[self.path("ledger", n) for n in names])
        return {r["run_id"]: r.asDict() for r in rows.collect()}

    @staticmethod
    def _chain(entries: dict[int, dict]) -> list[dict]:
        runs, at = [], max(entries, default=None)
        while at is not None:
            if entries[at]["run_at"] is not None:
                runs.append(entries[at])
            at = entries[at]["follows"]
        return runs[::-1]

    def committed(self) -> list[dict]:
        """The catalogue's runs in order."""
        return self._chain(self._entries())

    def last_run(self) -> dict | None:
        runs = self.committed()
        return runs[-1] if runs else None

    def ledger(self) -> DataFrame:
        """The catalogue's runs in the columns of the run ledger."""
        names = [f.name for f in schemas.ETL_RUNS.fields]
        return self.spark.createDataFrame([tuple(r[n] for n in names) for r in self.committed()], schemas.ETL_RUNS)

    def _changes(self, runs: Sequence[dict]) -> DataFrame:
        paths = [r["changes"] for r in runs if r["changes"]]  # a run that changed nothing has none
        if not paths:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(*paths)

    def _saved(self, runs: Sequence[dict]) -> str | None:
        """Name of the newest saved open versions that ``runs`` lead to; it begins with their run's id."""
        ids = {r["run_id"] for r in runs}
        return max((n for n in finished_tables(self.spark, self.path("open")) if int(n[:10]) in ids), default=None)

    def active(self, runs: Sequence[dict] | None = None) -> DataFrame:
        """Open versions after the newest run, or after the last of ``runs``, the first ones of the catalogue's."""
        runs = self.committed() if runs is None else runs
        saved = self._saved(runs)
        later = [r for r in runs if saved is None or r["run_id"] > int(saved[:10])]
        held = None if saved is None else self.spark.read.schema(schemas.VERSION).parquet(self.path("open", saved))
        if not later:
            return empty_versions(self.spark) if held is None else held
        opened = self._changes(later).select("product_hash", "run_id", F.col("new").alias("version"))
        if held is not None:
            opened = opened.unionByName(held.select(
                "product_hash", F.lit(0).cast("bigint").alias("run_id"), F.struct(*schemas.VERSION_COLUMNS).alias("version")))
        newest = opened.groupBy("product_hash").agg(F.max_by("version", "run_id").alias("version"))
        return newest.where(F.col("version").isNotNull()).select("version.*")

    def history(self) -> DataFrame:
        """Closed versions."""
        return self._changes(self.committed()).where(F.col("old").isNotNull()).select("old.*")

    def events(self) -> DataFrame:
        """One event per new, changed or vanished key of each run."""
        return event_rows(self._changes(self.committed()))

    def changes(self) -> DataFrame:
        """The change log: all events with their ids."""
        return number_events(self.events())

    def versions(self) -> DataFrame:
        """Every version, open and closed, of the committed catalogue."""
        return self.active().unionByName(self.history())

    # -- writing

    def _commit(self, run_id: int, follows: int | None, run_at: Column, rows_input: int = 0, stats: dict | None = None,
                input_name: str = "", content: str | None = None, changes: str | None = None, snapshot: str | None = None) -> None:
        row = self.spark.range(1, numPartitions=1).select(
            F.lit(run_id).cast("bigint").alias("run_id"), run_at.alias("run_at"), F.lit(input_name).alias("input_db"),
            F.lit(rows_input).cast("bigint").alias("rows_input"), F.lit(json.dumps(stats)).alias("stats_json"),
            F.lit(follows).cast("bigint").alias("follows"), *[F.lit(v).cast("string").alias(k) for k, v in (
                ("content", content), ("changes", changes), ("snapshot", snapshot))])
        row.write.parquet(self.path("ledger", f"{run_id:010d}-{uuid.uuid4().hex}"))

    def go_back(self, run: dict | None) -> None:
        """Make ``run`` (one of :meth:`committed`, or None for none) the newest run; later ones no longer count."""
        self._commit(max(self._entries(), default=0) + 1, run and run["run_id"], F.lit(None).cast("timestamp"))

    def apply(self, snapshot: Snapshot, input_name: str = "", allow_empty: bool = False,
              tracked: Sequence[str] = TRACKED_COLUMNS) -> RunResult:
        """Merge one enriched snapshot as the next run and commit it."""
        if not allow_empty and not snapshot.listings:
            raise ValueError(f"refusing an empty snapshot for run at {snapshot.run_at}")
        entries = self._entries()
        runs, last = self._chain(entries), max(entries, default=0)
        classified = classify(self.active(runs), open_versions(snapshot.rows, snapshot.run_at), tracked)
        target = self.path("changes", f"{last + 1:010d}-{uuid.uuid4().hex}")
        logged_changes(classified, last + 1, snapshot.run_at).write.parquet(target)
        counts = run_counters(self.spark.read.schema(CHANGE_SCHEMA).parquet(target)).first()
        result = self._commit_merge(last + 1, last, snapshot, counts.asDict() if counts else {}, input_name, target)
        self._save_if_due([*runs, {"run_id": last + 1, "stats_json": json.dumps(result.counters), "changes": target}])
        return result

    def _commit_merge(self, run_id: int, last: int, snapshot: Snapshot, counts: dict, input_name: str, changes: str | None) -> RunResult:
        stats = dict.fromkeys(schemas.RUN_COUNTERS, 0) | {k: int(counts.get(k, 0)) for k in CHANGE_COUNTERS}
        stats["unchanged"] = snapshot.listings - sum(stats[k] for k in CHANGE_COUNTERS[:3])
        stats["duplicates_in_raw"] = snapshot.rows_input - snapshot.distinct_keys
        self._commit(run_id, last or None, ts(snapshot.run_at), snapshot.rows_input, stats, input_name, snapshot.content,
                     changes, snapshot.stored_at)
        return RunResult("ok", run_id, snapshot.run_at, snapshot.rows_input, stats)

    def apply_stored(self, snapshots: Sequence[Snapshot], input_name: str = "", tracked: Sequence[str] = TRACKED_COLUMNS) -> list[RunResult]:
        """Merge stored snapshots of successive crawls as the next runs, and commit one after the other.

        The changes of all runs come from one pass, so the open versions are not read and dealt out again for every crawl.
        """
        entries = self._entries()
        runs, last = self._chain(entries), max(entries, default=0)
        times = F.array(*[ts(s.run_at) for s in snapshots])
        rows = snapshot_rows(self.spark, *[s.stored_at for s in snapshots])
        step = F.array_position(times, F.col("valid_from")).cast("int")
        opened = open_versions(rows, F.col("scraped_at")).withColumn("step", step)
        found = with_change_class(successive_changes(self.active(runs), opened, len(snapshots), tracked), tracked)
        target = self.path("changes", f"{last + 1:010d}-{uuid.uuid4().hex}")
        changes = logged_changes(found, F.col("step") + last, F.element_at(times, F.col("step")))
        changes.withColumn("run", F.col("run_id")).write.partitionBy("run").parquet(target)
        written = self.spark.read.schema(CHANGE_SCHEMA).parquet(target)
        counts = {r["run_id"]: r.asDict() for r in run_counters(written).collect()}
        results = []
        for run_id, snapshot in enumerate(snapshots, last + 1):
            part = f"{target}/run={run_id}" if run_id in counts else None
            results.append(self._commit_merge(run_id, run_id - 1, snapshot, counts.get(run_id, {}), input_name, part))
            runs.append({"run_id": run_id, "stats_json": json.dumps(results[-1].counters), "changes": part})
        self._save_if_due(runs)
        return results

    def stored_snapshots(self) -> dict[tuple[datetime, str], str]:
        """Where the snapshot of every crawl merged so far is stored, by crawl time and content."""
        return {(r["run_at"], r["content"]): r["snapshot"] for r in self._entries().values() if r["snapshot"]}

    def _save_if_due(self, runs: list[dict]) -> None:
        saved, logged, held = self._saved(runs), 0, 0
        for run in runs:
            stats = json.loads(run["stats_json"])
            held += stats["new_products"] - stats["discontinued"]
            if saved is None or run["run_id"] > int(saved[:10]):
                logged += sum(stats[k] for k in CHANGE_COUNTERS)
        if logged > SAVE_AFTER * held:
            self.save_open(self.active(runs), runs[-1]["run_id"])

    def save_open(self, versions: DataFrame | None = None, run_id: int | None = None, tag: str = "") -> str:
        """Write the open versions after a run (default: the newest) as a table; the newest written to its end counts."""
        run_id = self.last_run()["run_id"] if run_id is None else run_id
        made = [n for n in finished_tables(self.spark, self.path("open")) if int(n[:10]) == run_id]
        target = self.path("open", f"{run_id:010d}-{len(made) + 1:06d}-{tag or 'all'}-{uuid.uuid4().hex[:8]}")
        (self.active() if versions is None else versions).select(*schemas.VERSION_COLUMNS).write.parquet(target)
        return target

    def continue_from(self, other: CatalogStore) -> None:
        """Start this empty catalogue with the runs of ``other``, which it shares but never changes."""
        names = finished_tables(self.spark, other.path("ledger"))
        if names and not self._entries():
            rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(*[other.path("ledger", n) for n in names])
            rows.coalesce(1).write.parquet(self.path("ledger", f"{0:010d}-{uuid.uuid4().hex}"))

    def withdrawn(self) -> set[datetime]:
        """Crawls that were taken out of the catalogue."""
        names = finished_tables(self.spark, self.path("withdrawn"))
        paths = [self.path("withdrawn", n) for n in names]
        return {r["crawl"] for r in self.spark.read.schema("crawl timestamp").parquet(*paths).collect()} if paths else set()

    def withdraw(self, crawl: str) -> None:
        """Take a crawl out at the next replay, and leave it out of all later ones; its raw rows stay where they are."""
        at = ts(crawl).alias("crawl")
        written_once(self.spark, self.path("withdrawn"), fingerprint(crawl), lambda: self.spark.range(1).select(at))

    def adopt(self, versions: DataFrame, run_at: str) -> RunResult:
        """Start this empty catalogue with versions kept elsewhere, such as another catalogue's or an export's.

        Keys with several open versions are repaired first; what the repair closes goes to the history.
        """
        if self._entries():
            raise ValueError("only an empty catalogue can take over versions")
        kept, closed = repair_active(versions.where("is_active = 1"), run_at)
        closed = versions.where("is_active = 0").select(*schemas.VERSION_COLUMNS).unionByName(closed)
        version, none = F.struct(*schemas.VERSION_COLUMNS), F.lit(None).cast(VERSION_TYPE)
        rows = kept.select("product_hash", none.alias("old"), version.alias("new")).unionByName(
            closed.select("product_hash", version.alias("old"), none.alias("new")))
        target = self.path("changes", f"{1:010d}-{uuid.uuid4().hex}")
        rows.select(F.lit(1).cast("bigint").alias("run_id"), ts(run_at).alias("run_at"), "product_hash",
                    F.lit(None).cast("string").alias("change_class"), F.lit(None).cast("string").alias("details_json"),
                    "old", "new").write.parquet(target)
        opened = self.spark.read.schema(CHANGE_SCHEMA).parquet(target).where(F.col("new").isNotNull()).select("new.*")
        n = opened.count()
        self.save_open(opened, 1)
        stats = dict.fromkeys(schemas.RUN_COUNTERS, 0) | {"new_products": n}
        self._commit(1, None, ts(run_at), n, stats, "adopted", None, target)
        return RunResult("ok", 1, run_at, n, stats)


def crawl_key(c: Column) -> Column:
    """Partition value naming a crawl time."""
    return C.utc_text(c, "yyyyMMdd'T'HHmmssSSSSSS")


def _utc(value):
    """A driver-side timestamp value (naive values are local time, as collected) in UTC."""
    return value.astimezone(timezone.utc)


def _crawl_text(value) -> str:
    return _utc(value).strftime("%Y%m%dT%H%M%S%f")


def _run_at_text(value) -> str:
    """ISO text of a driver-side timestamp value (UTC)."""
    return _utc(value).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z" if hasattr(value, "strftime") else str(value)


# ---------------------------------------------------------------- jobs


def catalog_refresh(spark: SparkSession, raw: DataFrame, store: CatalogStore, run_at: str = DEFAULT_RUN_AT,
                    input_name: str = "products_raw", allow_empty: bool = False,
                    enrich: Callable[[DataFrame], DataFrame] = enrich_listings) -> RunResult:
    """One catalogue run over a raw table: collapse, enrich, merge, log and record.

    The name and price columns must exist.  A run time already committed in the
    store's ledger is not merged again.
    """
    conform_schema(raw, ts(run_at))  # fails early without a name or price column
    last = store.last_run()
    if last is not None and _run_at_text(last["run_at"]) >= _run_at_text(driver_time(spark, run_at)):
        return RunResult("ok", int(last["run_id"]), run_at, int(last["rows_input"]),
                         json.loads(last["stats_json"]), skipped=True)
    # One pass over the raw rows gives both the snapshot and the run's counters.
    keyed_path = store.path("snapshots", uuid.uuid4().hex)
    latest_keyed(raw, ts(run_at)).drop("scraped_at").write.parquet(keyed_path)
    keyed = spark.read.parquet(keyed_path)
    totals = input_counters(keyed).first()
    snapshot = Snapshot(enrich(keyed.where(~F.col("blank")).drop("blank", "key_rows")), run_at,
                        int(totals["rows_input"] or 0), int(totals["distinct_keys"]), int(totals["listings"]))
    result = store.apply(snapshot, input_name, allow_empty)
    # Reports read a refreshed catalogue's open versions over and over.
    store.save_open()
    return result


def driver_time(spark: SparkSession, run_at: str):
    """The timestamp a run-time text names, as a driver value."""
    return spark.range(1).select(ts(run_at).alias("t")).collect()[0]["t"]


def replay_history(spark: SparkSession, raw: DataFrame, store: CatalogStore,
                   input_name: str = "products_raw", crawls: Sequence | None = None,
                   contents: Mapping[datetime, str] | None = None,
                   enrich: Callable[[DataFrame], DataFrame] = enrich_listings) -> list[RunResult]:
    """Bring the catalogue to one run per crawl, in ascending time, over the raw observations.

    Runs whose crawls still have the same rows stay.  From the first crawl on that is new, gone or has other rows than
    when it was merged, the catalogue goes back and merges again, so a restarted replay continues where it stopped, an
    added crawl costs one run and a late row costs the runs from its crawl on.

    ``crawls`` limits the runs to those crawl times; ``contents`` passes a text per crawl that tells its rows, if the
    caller has them.  The snapshots of crawls never merged before are keyed and enriched in one pass over their raw rows
    and written as one partition per crawl; a crawl merged before with the same rows has its snapshot already.
    """
    contents = dict(content_texts(crawl_sums(raw).collect()) if contents is None else contents)
    left_out = store.withdrawn()
    contents = {c: v for c, v in contents.items() if c not in left_out and (crawls is None or c in crawls)}
    wanted, runs = sorted(contents), store.committed()
    same = 0
    while same < min(len(runs), len(wanted)) and (runs[same]["run_at"], runs[same]["content"]) == (
            wanted[same], contents[wanted[same]]):
        same += 1
    if same < len(runs):
        store.go_back(runs[same - 1] if same else None)
    pending = wanted[same:]
    if not pending:
        return []
    stored = store.stored_snapshots()
    parts = {c: stored[c, contents[c]] for c in pending if (c, contents[c]) in stored}
    fresh = [c for c in pending if c not in parts]

    def snapshots() -> DataFrame:
        rows = crawl_keyed(raw.where(F.col("scraped_at").isin(fresh)))
        # Keys travel as bytes, half as long as their hex digits.
        rows = rows.withColumns({"crawl": crawl_key(F.col("scraped_at")), "product_hash": F.unhex("product_hash")})
        return enrich(rows).withColumn("product_hash", F.lower(F.hex("product_hash")))

    if fresh:
        tag = fingerprint(*[f"{_crawl_text(c)}={contents[c]}" for c in fresh])
        prepared = written_once(spark, store.path("snapshots"), tag, snapshots, ["crawl"])
        parts |= {c: f"{prepared}/crawl={_crawl_text(c)}" for c in fresh}
    counts = {r["scraped_at"]: r for r in input_counters(spark.read.parquet(*parts.values())).collect()}
    return store.apply_stored([Snapshot(
        snapshot_rows(spark, parts[c]), _run_at_text(c), counts[c]["rows_input"], counts[c]["distinct_keys"],
        counts[c]["listings"], contents[c], parts[c]) for c in pending], input_name)


def snapshot_rows(spark: SparkSession, *paths: str) -> DataFrame:
    """Stored crawl snapshots without their blank titles."""
    return spark.read.parquet(*paths).where(~F.col("blank")).drop("blank", "key_rows")


def last_classification(store: CatalogStore) -> DataFrame:
    """The newest run's merge again: every key of the catalogue before it and of its crawl, with the change class."""
    runs = store.committed()
    new = open_versions(snapshot_rows(store.spark, runs[-1]["snapshot"]), _run_at_text(runs[-1]["run_at"]))
    return classify(store.active(runs[:-1]), new)


def with_repairs(versions: DataFrame, before: DataFrame) -> DataFrame:
    """``versions`` with ``repaired``: whether ``before`` has no version equal in key, interval, title and price."""
    same = ["product_hash", "valid_from", "valid_to", "product_name", "price_raw"]
    known = before.select(F.struct(*same).alias("known")).distinct()
    matched = F.col("known").eqNullSafe(F.struct(*same)) & (F.col("known.product_hash") == F.col("product_hash"))
    return versions.join(known, matched, "left").withColumn("repaired", F.col("known").isNull()).drop("known")


def ledger_counters(store: CatalogStore) -> DataFrame:
    """One row per committed run: time, rows read and the six counters unpacked."""
    payload = F.try_parse_json("stats_json")
    return store.ledger().select(
        "run_id", "run_at", "rows_input",
        *[F.try_variant_get(payload, f"$.{k}", "bigint").alias(k) for k in schemas.RUN_COUNTERS])


def versions_as_of(versions: DataFrame, at: str | Column) -> DataFrame:
    """Versions valid at ``at``: valid_from <= at < valid_to (open end when null)."""
    t = ts(at)
    return versions.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def multi_active_keys(versions: DataFrame) -> DataFrame:
    """Keys with more than one open version; a sound catalogue gives none."""
    return (versions.where(F.col("is_active") == 1).groupBy("product_hash")
            .agg(F.count(F.lit(1)).alias("open_versions")).where(F.col("open_versions") > 1))


def recent_history(history: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` archived versions by (valid_to, product_hash), shown oldest first."""
    last = history.orderBy(F.col("valid_to").desc(), F.col("product_hash").desc()).limit(n)
    # At most n rows remain, so numbering them in one partition is cheap.
    pos = F.row_number().over(Window.orderBy("valid_to", "product_hash")).cast("int")
    return last.select(pos.alias("position"), "product_hash", "product_name", "price_raw", "valid_from",
                       "valid_to").orderBy("position")


def product_history(versions: DataFrame, key: str | Column) -> DataFrame:
    """Closed versions of one key, newest first, numbered from 1."""
    k = key if isinstance(key, Column) else F.lit(key)
    rows = versions.where((F.col("product_hash") == k) & (F.col("is_active") == 0))
    pos = F.row_number().over(Window.partitionBy("product_hash").orderBy(F.col("valid_from").desc(),
                                                                         F.col("raw_id").desc())).cast("int")
    return rows.select(pos.alias("position"), "product_hash", "product_name", "price_raw", "valid_from",
                       "valid_to").orderBy("position")


def field_diff(classified: DataFrame, fields: Sequence[str] = ("product_name", "price_raw")) -> DataFrame:
    """For keys open before and in the snapshot: one row per raw field whose value changed.

    Titles compare trimmed and case-sensitive, other fields as text; nulls
    equal only nulls.  Old and new values are returned as text, untrimmed.
    """
    both = classified.where(F.col("a").isNotNull() & F.col("s").isNotNull())
    parts = []
    for f in fields:
        old, new = F.col(f"a.{f}").cast("string"), F.col(f"s.{f}").cast("string")
        same = F.trim(old).eqNullSafe(F.trim(new)) if f == "product_name" else old.eqNullSafe(new)
        parts.append(both.where(~same).select("product_hash", F.lit(f).alias("field"), old.alias("old_value"),
                                              new.alias("new_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_price_corrections(active: DataFrame, corrections: DataFrame) -> DataFrame:
    """Active versions with manual prices applied in place (no new version); ``corrected`` marks changed rows.

    Per key the correction entered last wins, then the largest id; null prices
    and keys matching no active row change nothing.
    """
    best = (corrections.where(F.col("price_raw").isNotNull())
            .groupBy("product_hash")
            .agg(F.max(F.struct("corrected_at", "correction_id", "price_raw")).alias("_c")))
    joined = active.join(best, "product_hash", "left")
    hit = F.col("_c").isNotNull()
    price = F.when(hit, F.col("_c.price_raw")).otherwise(F.col("price_raw"))
    return joined.withColumns({
        "price_raw": price,
        "price_in_millions": F.when(hit, C.price_in_millions(price)).otherwise(F.col("price_in_millions")),
        "corrected": hit,
    }).drop("_c")


def correct_store_prices(store: CatalogStore, corrections: DataFrame, tag: str) -> DataFrame:
    """Correct prices of the newest run's open versions; returns those versions, with ``corrected`` marking changed ones.

    The corrected versions are saved as the open ones.  A correction that stopped half way changes nothing and can be
    repeated; one already made under the same ``tag`` is not made again.
    """
    last = store.last_run()
    if last is None:
        raise ValueError("the catalogue has no committed run to correct")
    name = f"{last['run_id']}-{tag}"
    fixed = store.spark.read.parquet(written_once(
        store.spark, store.path("corrected"), name, lambda: apply_price_corrections(store.active(), corrections)))
    if not any(f"-{tag}-" in saved for saved in finished_tables(store.spark, store.path("open"))):
        store.save_open(fixed, last["run_id"], tag)
    return fixed


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The replay stated declaratively: a key's version opens at a run where the key
# is present and was absent from the previous run, or its trimmed title or
# price differ from the previous run's row; it closes at the run after its
# last consecutive unchanged presence.

def _sql(fragment: str, c: str = "product_name") -> str:
    return fragment.replace("{c}", c)


_REPLAY_STEPS = f"""
snap AS (
  SELECT scraped_at AS run_at, raw_id, product_name, coalesce(price_raw, 0) AS price_raw, product_hash
  FROM (SELECT *, {_sql(C.SQL_PRODUCT_HASH)} AS product_hash FROM products_raw
        WHERE scraped_at IS NOT NULL AND NOT {_sql(C.SQL_IS_BLANK)})
  QUALIFY row_number() OVER (PARTITION BY scraped_at, product_hash ORDER BY raw_id) = 1),
runs AS (SELECT run_at, row_number() OVER (ORDER BY run_at) AS rn FROM (SELECT DISTINCT run_at FROM snap)),
s AS (SELECT snap.*, runs.rn FROM snap JOIN runs USING (run_at)),
cmp AS (
  SELECT cur.*, prev.rn IS NOT NULL AS had_prev,
         (prev.rn IS NULL OR trim(cur.product_name) IS DISTINCT FROM trim(prev.product_name)
          OR cur.price_raw IS DISTINCT FROM prev.price_raw) AS opens
  FROM s cur LEFT JOIN s prev ON prev.product_hash = cur.product_hash AND prev.rn = cur.rn - 1),
ver AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY product_hash ORDER BY rn) AS vid FROM cmp),
spans AS (SELECT product_hash, vid, min(rn) AS first_rn, max(rn) AS last_rn FROM ver GROUP BY ALL),
versions AS (
  SELECT sp.product_hash, f.run_at AS valid_from, nx.run_at AS valid_to,
         CASE WHEN nx.run_at IS NULL THEN 1 ELSE 0 END AS is_active,
         f.product_name, f.price_raw, f.raw_id, sp.first_rn, sp.last_rn
  FROM spans sp JOIN ver f ON f.product_hash = sp.product_hash AND f.rn = sp.first_rn
  LEFT JOIN runs nx ON nx.rn = sp.last_rn + 1),
open_at AS (  -- the version open after run rn, for every key present in rn
  SELECT v.product_hash, s.rn, v.product_name AS v_name, v.price_raw AS v_price
  FROM versions v JOIN s ON s.product_hash = v.product_hash AND s.rn BETWEEN v.first_rn AND v.last_rn),
classes AS (
  SELECT c.*, runs.run_at FROM (
    SELECT coalesce(cur.product_hash, old.product_hash) AS product_hash, coalesce(cur.rn, old.rn + 1) AS rn,
           CASE WHEN old.product_hash IS NULL THEN 'new'
                WHEN cur.product_hash IS NULL THEN 'discontinued'
                WHEN trim(cur.product_name) IS DISTINCT FROM trim(old.v_name) THEN 'attribute_update'
                WHEN cur.price_raw IS DISTINCT FROM old.v_price THEN 'price_update'
                ELSE 'unchanged' END AS change_class,
           old.v_price AS old_price_raw, cur.price_raw AS new_price_raw,
           old.v_name AS old_name, cur.product_name AS new_name
    FROM s cur FULL OUTER JOIN open_at old ON old.product_hash = cur.product_hash AND old.rn = cur.rn - 1) c
  JOIN runs USING (rn))
"""

CATALOG_HISTORY_REPLAY_SQL = f"""
WITH {_REPLAY_STEPS}
SELECT product_hash, valid_from, valid_to, CAST(is_active AS INTEGER) AS is_active, product_name, price_raw, raw_id
FROM versions
"""

CLASSIFY_CHANGES_SQL = f"""
WITH {_REPLAY_STEPS}
SELECT product_hash, change_class, old_price_raw, new_price_raw, old_name, new_name
FROM classes WHERE rn = (SELECT max(rn) FROM runs)
"""

CHANGE_EVENTS_SQL = f"""
WITH {_REPLAY_STEPS}
SELECT run_at, product_hash, change_class AS change_type, old_price_raw, new_price_raw, old_name, new_name
FROM classes WHERE change_class <> 'unchanged'
"""

RUN_COUNTERS_SQL = f"""
WITH {_REPLAY_STEPS},
counted AS (
  SELECT scraped_at AS run_at, count(*) AS rows_input,
         count(*) - count(DISTINCT {_sql(C.SQL_PRODUCT_HASH)}) AS duplicates_in_raw
  FROM products_raw WHERE scraped_at IS NOT NULL GROUP BY 1)
SELECT run_at, rows_input, duplicates_in_raw,
       count(*) FILTER (WHERE change_class = 'new') AS new_products,
       count(*) FILTER (WHERE change_class = 'price_update') AS price_updates,
       count(*) FILTER (WHERE change_class = 'attribute_update') AS attribute_updates,
       count(*) FILTER (WHERE change_class = 'discontinued') AS discontinued,
       count(*) FILTER (WHERE change_class = 'unchanged') AS unchanged
FROM counted JOIN classes USING (run_at) GROUP BY run_at, rows_input, duplicates_in_raw
"""

CATALOG_AS_OF_SQL = f"""
WITH {_REPLAY_STEPS}
SELECT product_hash, product_name, price_raw, valid_from, valid_to FROM versions
WHERE valid_from <= TIMESTAMPTZ '2025-10-04 00:00:00+00' AND (valid_to IS NULL OR TIMESTAMPTZ '2025-10-04 00:00:00+00' < valid_to)
"""

RECENT_HISTORY_SQL = f"""
WITH {_REPLAY_STEPS},
last AS (SELECT * FROM versions WHERE is_active = 0 ORDER BY valid_to DESC, product_hash DESC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY valid_to, product_hash) AS INTEGER) AS position,
       product_hash, product_name, price_raw, valid_from, valid_to FROM last
"""

PRODUCT_HISTORY_SQL = f"""
WITH {_REPLAY_STEPS},
top AS (SELECT {_sql(C.SQL_PRODUCT_HASH)} AS k FROM (
          SELECT product_name FROM products_raw WHERE product_name IS NOT NULL
          GROUP BY product_name ORDER BY count(*) DESC, product_name LIMIT 1))
SELECT CAST(row_number() OVER (ORDER BY valid_from DESC) AS INTEGER) AS position,
       product_hash, product_name, price_raw, valid_from, valid_to
FROM versions WHERE is_active = 0 AND product_hash = (SELECT k FROM top)
"""

MULTI_ACTIVE_KEYS_SQL = f"""
WITH {_REPLAY_STEPS}
SELECT product_hash, count(*) AS open_versions FROM versions WHERE is_active = 1
GROUP BY product_hash HAVING count(*) > 1
"""

ATTRIBUTE_DIFF_SQL = f"""
WITH {_REPLAY_STEPS},
both_sides AS (
  SELECT c.product_hash, c.old_name, c.new_name, c.old_price_raw, c.new_price_raw
  FROM classes c WHERE c.rn = (SELECT max(rn) FROM runs) AND c.change_class NOT IN ('new', 'discontinued'))
SELECT product_hash, 'product_name' AS field, old_name AS old_value, new_name AS new_value FROM both_sides
WHERE trim(old_name) IS DISTINCT FROM trim(new_name)
UNION ALL
SELECT product_hash, 'price_raw', CAST(old_price_raw AS VARCHAR), CAST(new_price_raw AS VARCHAR) FROM both_sides
WHERE CAST(old_price_raw AS VARCHAR) IS DISTINCT FROM CAST(new_price_raw AS VARCHAR)
"""
