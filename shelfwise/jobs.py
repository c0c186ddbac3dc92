"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads ``<root>/<table>.parquet``, runs the operators with their default
parameters and returns a lazy DataFrame.  Jobs that need a committed catalogue
build it once under the session's shared work folder (``spark.checkpoint.dir``),
named after the inputs and parameters, and later jobs of the session reuse it.
"""

from __future__ import annotations

import inspect
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .functions import columns as C
from .operators import dedup, enrich, quality, reports
from .operators.enrich import enrich_brand
from .plans import catalog, changes, deals, makers, market, price_series, prices, reconcile
from .rules import brand, titles
from .session import data_files, fingerprint, finished_tables, path_exists, work_dir, written_once
from .sources import export, pages
from .sources.growing import content_texts, crawl_sums, recorded_contents, table_identity
from .sources.tables import scan_table, table_path
from .sources.warehouse import Warehouse

RUN_AT = catalog.DEFAULT_RUN_AT
AS_OF = "2025-10-04T00:00:00Z"
LOAD_TIME = "2025-10-25T00:00:00Z"
INTERRUPTED_CRAWL = "2025-10-01T01:00:00Z"
# Bump when a change alters what committed work folders hold.
LAYOUT = "catalog-v7"

REFRESH_COLUMNS = ["product_hash", "raw_id", "product_name", *schemas.ATTRIBUTE_COLUMNS, "price_raw",
                   "price_in_millions", "processed_at", "valid_from", "valid_to", "is_active"]
REPLAY_COLUMNS = ["product_hash", "valid_from", "valid_to", "is_active", "product_name", "price_raw", "raw_id"]
VIEW_COLUMNS = ["product_hash", "product_name", "brand", "price_raw", "price_in_millions"]


RULES = (inspect.getsource(titles), inspect.getsource(brand))


def input_tag(spark: SparkSession, root: str, *names: str) -> str:
    """Identity of the input tables' files and of the title rules: for work that is done over when a table changes."""
    files = [data_files(spark, table_path(root, name)) for name in names]
    return fingerprint(LAYOUT, *RULES, *[f"{path}:{state}" for held in files for path, state in sorted(held.items())])


def table_tag(spark: SparkSession, root: str, *names: str) -> str:
    """Identity of tables that grow, and of the title rules: for work that goes on when files are added."""
    return fingerprint(LAYOUT, *RULES, *[table_identity(spark, root, name) for name in names])


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "products_raw")


# ---------------------------------------------------------------- committed catalogues


def title_dictionary(spark: SparkSession, root: str, newest: DataFrame | None = None) -> DataFrame:
    """Attributes of every distinct raw title, shared by the catalogue jobs.

    Only titles not seen before go through the rules, as a further part.  A job that needs no more than each product's
    ``newest`` row passes these rows; the other titles then wait for a job that needs them.
    """
    folder, tag = work_dir(spark, "titles", table_tag(spark, root, "products_raw")), input_tag(spark, root, "products_raw")
    names = finished_tables(spark, folder)
    parts = [f"{folder}/{name}" for name in names]
    if newest is not None and tag not in [name.rpartition(".")[0] for name in names]:
        tag += "-newest"

    def new_titles() -> DataFrame:
        titles = (_raw(spark, root) if newest is None else newest).select("product_name")
        if parts:
            known = spark.read.parquet(*parts)
            titles = titles.distinct().join(known, titles["product_name"].eqNullSafe(known["title"]), "left_anti")
        return enrich.title_dictionary(titles)

    latest = written_once(spark, folder, tag, new_titles)
    return spark.read.parquet(*{*parts, latest})


def _enricher(spark: SparkSession, root: str):
    dictionary = title_dictionary(spark, root)
    return lambda df: enrich.enrich_from_dictionary(df, dictionary)


def refreshed_catalog(spark: SparkSession, root: str, run_at: str = RUN_AT) -> catalog.CatalogStore:
    """A catalogue holding one refresh run over all raw observations (built once per input)."""
    store = catalog.CatalogStore(spark, work_dir(spark, "refresh", fingerprint(input_tag(spark, root, "products_raw"),
                                                                               run_at)))
    if store.last_run() is None:
        catalog.catalog_refresh(spark, _raw(spark, root), store, run_at, enrich=lambda newest: enrich.enrich_from_dictionary(
            newest, title_dictionary(spark, root, newest)))
    return store


def replayed_catalog(spark: SparkSession, root: str) -> catalog.CatalogStore:
    """The catalogue that every crawl was merged into in time order.

    It belongs to the table and not to its present files: a crawl added to the table is one more run.
    """
    base = work_dir(spark, "replay", table_tag(spark, root, "products_raw"))
    store = catalog.CatalogStore(spark, f"{base}/catalogue")
    contents = recorded_contents(spark, root, "products_raw", f"{base}/files")
    catalog.replay_history(spark, _raw(spark, root), store, contents=contents, enrich=lambda df: _enricher(spark, root)(df))
    return store


def enriched_view(spark: SparkSession, root: str, columns: list[str] | None = None,
                  run_at: str = RUN_AT) -> DataFrame:
    """The market view read from the committed refresh, with ``columns`` (default: all) besides its own."""
    return market.market_view(refreshed_catalog(spark, root, run_at).active(), columns)


# ---------------------------------------------------------------- raw profiles


def crawl_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.crawl_quality_profile(_raw(spark, root))


def brand_price_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return quality.brand_price_by_snapshot(_raw(spark, root))


def late_observations(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_observations(_raw(spark, root))


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_completeness(_raw(spark, root), scan_table(spark, root, "snapshot_markers"))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_products(_raw(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(_raw(spark, root))


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_profile(_raw(spark, root))


def distinct_observations(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_observations(_raw(spark, root))


# ---------------------------------------------------------------- keys and enrichment


def latest_per_key(spark: SparkSession, root: str, run_at: str = RUN_AT) -> DataFrame:
    return dedup.latest_per_key(_raw(spark, root), catalog.ts(run_at))


def enrich_brand_job(spark: SparkSession, root: str) -> DataFrame:
    rows = _raw(spark, root).dropDuplicates(["raw_id"]).select("raw_id", "product_name")
    return enrich_brand(rows)


def enrich_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """All nine attributes for every distinct observation, looked up in the committed title dictionary."""
    rows = _raw(spark, root).dropDuplicates(["raw_id"]).select("raw_id", "product_name", "price_raw", "scraped_at")
    return enrich.enrich_from_dictionary(rows, title_dictionary(spark, root))


# ---------------------------------------------------------------- pages and loads


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "listing_pages")


def html_listings(spark: SparkSession, root: str) -> DataFrame:
    return pages.html_listings(_pages(spark, root))


def page_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_parse_audit(_pages(spark, root))


def page_listing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse all pages, keep the first listing per title per crawl, write each crawl's snapshot."""
    target = work_dir(spark, "crawl-snapshots", input_tag(spark, root, "listing_pages"))
    pages.write_crawl_snapshots(pages.crawl_snapshot_rows(_pages(spark, root)), target)
    return pages.read_crawl_snapshots(spark, target)


def observation_append(spark: SparkSession, root: str) -> DataFrame:
    """Append every parsed listing as an observation; pages already appended are skipped."""
    target = work_dir(spark, "observations", table_tag(spark, root, "listing_pages"))
    pages.append_observations(spark, _pages(spark, root), target)
    return pages.read_observations(spark, target)


def csv_listing_load(spark: SparkSession, root: str, load_time: str = LOAD_TIME) -> DataFrame:
    return export.load_listing_export(scan_table(spark, root, "listing_export"), catalog.ts(load_time))


def listing_file_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Load a list of listings from a CSV file and check it against the refreshed catalogue."""
    folder = work_dir(spark, "listing-files", input_tag(spark, root, "listing_export"))
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        export.write_csv(scan_table(spark, root, "listing_export").coalesce(1), folder)
    lines = export.read_listing_csv(spark, folder)
    listings = export.load_listing_export(lines.where(F.col("unreadable").isNull()), catalog.ts(LOAD_TIME))
    return reconcile.reconcile_listings(listings, refreshed_catalog(spark, root).active())


# ---------------------------------------------------------------- catalogue runs


def catalog_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refreshed_catalog(spark, root).active().select(*REFRESH_COLUMNS)


def catalog_history_replay(spark: SparkSession, root: str) -> DataFrame:
    return replayed_catalog(spark, root).versions().select(*REPLAY_COLUMNS)


def catalog_update_run(spark: SparkSession, root: str) -> DataFrame:
    """The production run: new pages in, merged catalogue, export and warehouse out.

    The catalogue continues the replayed one.  Each page crawl later than its last run is one more run; earlier ones are
    set aside.
    """
    crawls = page_listing_ingest(spark, root)
    earlier = replayed_catalog(spark, root)
    base = work_dir(spark, "production", table_tag(spark, root, "products_raw", "listing_pages"))
    store = catalog.CatalogStore(spark, f"{base}/catalogue")
    store.continue_from(earlier)
    contents = {r["run_at"]: r["content"] for r in earlier.committed()}
    new = {c: text for c, text in content_texts(crawl_sums(crawls).collect()).items() if not contents or c > max(contents)}
    columns = ["raw_id", "product_name", "price_raw", "scraped_at"]
    observations = _raw(spark, root).select(*columns).unionByName(crawls.select(*columns))
    catalog.replay_history(spark, observations, store, "listing_pages", contents=contents | new,
                           enrich=lambda df: _enricher(spark, root)(df))
    warehouse, tag = Warehouse(spark, f"{base}/warehouse"), fingerprint(*sorted(f"{c}={t}" for c, t in (contents | new).items()))
    if store.last_run() is not None and warehouse.current() != tag:
        exported = export.read_csv(spark, _export_catalog(spark, store), schemas.VERSION)
        warehouse.publish({"products_current": exported, "etl_runs": store.ledger(), "changes_log": store.changes()}, tag)
    return store.versions().select(*[c for c in REPLAY_COLUMNS if c != "raw_id"])


def crawl_withdrawal(spark: SparkSession, root: str, crawl: str = INTERRUPTED_CRAWL) -> DataFrame:
    """The replayed catalogue without one bad crawl; ``repaired`` marks versions that it did not have before."""
    earlier = replayed_catalog(spark, root)
    store = catalog.CatalogStore(spark, work_dir(spark, "withdrawn", fingerprint(
        table_tag(spark, root, "products_raw"), crawl)))
    store.continue_from(earlier)
    store.withdraw(crawl)
    catalog.replay_history(spark, _raw(spark, root), store, enrich=lambda df: _enricher(spark, root)(df),
                           contents={r["run_at"]: r["content"] for r in earlier.committed()})
    return catalog.with_repairs(store.versions(), earlier.versions()).select(
        *[c for c in REPLAY_COLUMNS if c != "raw_id"], "repaired")


def _last_classification(spark: SparkSession, root: str) -> DataFrame:
    return catalog.last_classification(replayed_catalog(spark, root))


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    c = _last_classification(spark, root)
    return c.select("product_hash", F.col("change_class"), F.col("a.price_raw").alias("old_price_raw"),
                    F.col("s.price_raw").alias("new_price_raw"), F.col("a.product_name").alias("old_name"),
                    F.col("s.product_name").alias("new_name"))


def attribute_diff(spark: SparkSession, root: str) -> DataFrame:
    return catalog.field_diff(_last_classification(spark, root))


def change_events(spark: SparkSession, root: str) -> DataFrame:
    return replayed_catalog(spark, root).events().select(
        F.col("changed_at").alias("run_at"), "product_hash", "change_type", "old_price_raw", "new_price_raw",
        "old_name", "new_name")


def run_counters(spark: SparkSession, root: str) -> DataFrame:
    return catalog.ledger_counters(replayed_catalog(spark, root)).select(
        "run_at", "rows_input", "duplicates_in_raw", "new_products", "price_updates", "attribute_updates",
        "discontinued", "unchanged")


def price_drop_watch(spark: SparkSession, root: str, min_share: float = 0.05) -> DataFrame:
    """Price drops between the last two crawls; none when there are fewer."""
    store = replayed_catalog(spark, root)
    crawls = [r["run_at"] for r in store.committed()]
    versions = store.versions()
    return prices.price_drop_watch(versions if crawls[1:] else versions.limit(0), *(crawls[-2:] if crawls[1:] else (None, None)), min_share)


def discount_audit(spark: SparkSession, root: str) -> DataFrame:
    return prices.discount_audit(replayed_catalog(spark, root).versions())


def price_tier_volatility(spark: SparkSession, root: str) -> DataFrame:
    store = replayed_catalog(spark, root)
    return prices.price_tier_volatility(store.versions(), [r["run_at"] for r in store.committed()])


def retitled_products(spark: SparkSession, root: str) -> DataFrame:
    return prices.retitled_products(replayed_catalog(spark, root).versions())


def series_price_trend(spark: SparkSession, root: str) -> DataFrame:
    return quality.series_price_trend(quality.plausible_snapshots(_raw(spark, root), _enricher(spark, root)))


def unmatched_rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_rule_coverage(quality.plausible_snapshots(_raw(spark, root), _enricher(spark, root)))


def price_series_repair(spark: SparkSession, root: str) -> DataFrame:
    return price_series.price_series_repair(_raw(spark, root))


def market_price_index(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    crawls = raw.select("scraped_at").where("scraped_at is not null").distinct()
    return price_series.market_price_index(price_series.price_series_repair(raw), crawls)


def listing_survival(spark: SparkSession, root: str) -> DataFrame:
    store = replayed_catalog(spark, root)
    runs = [r["run_at"] for r in store.committed()] or [None]
    return price_series.listing_survival(store.versions(), *[F.lit(t).cast("timestamp") for t in (runs[0], runs[-1])])


def multi_active_keys(spark: SparkSession, root: str) -> DataFrame:
    return catalog.multi_active_keys(replayed_catalog(spark, root).versions())


def recent_history(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return catalog.recent_history(replayed_catalog(spark, root).history(), n)


def catalog_as_of(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return catalog.versions_as_of(replayed_catalog(spark, root).versions(), at).select(
        "product_hash", "product_name", "price_raw", "valid_from", "valid_to")


def product_history(spark: SparkSession, root: str, product_hash: str | None = None) -> DataFrame:
    """Closed versions of one key; by default the key of the most frequent raw title."""
    if product_hash is None:
        titles = _raw(spark, root).where(F.col("product_name").isNotNull())
        top = reports.modal_value(titles, "product_name").select(C.product_hash("product_name")).scalar()
        key = top
    else:
        key = F.lit(product_hash)
    return catalog.product_history(replayed_catalog(spark, root).versions(), key)


def replace_and_archive(spark: SparkSession, root: str) -> DataFrame:
    """Row-id keyed loads, one per crawl: rows missing from the next load are archived, the rest replaced."""
    from .plans.replace import replace_and_archive as run
    return run(_raw(spark, root), _enricher(spark, root))


def correct_prices(spark: SparkSession, root: str) -> DataFrame:
    """Apply the manual price corrections to a refreshed catalogue of its own, in place."""
    base = refreshed_catalog(spark, root)
    store = catalog.CatalogStore(spark, work_dir(spark, "corrected", fingerprint(
        input_tag(spark, root, "products_raw", "price_corrections"), RUN_AT)))
    if store.last_run() is None:
        store.adopt(base.active(), RUN_AT)
    corrections = scan_table(spark, root, "price_corrections")
    fixed = catalog.correct_store_prices(store, corrections, input_tag(spark, root, "price_corrections"))
    return fixed.select("product_hash", "product_name", "price_raw", "price_in_millions", "corrected")


def lookup_product(spark: SparkSession, root: str) -> DataFrame:
    keys = scan_table(spark, root, "price_corrections").select("product_hash")
    active = refreshed_catalog(spark, root).active()
    return active.join(keys, "product_hash", "left_semi").select("product_hash", "product_name", "brand",
                                                                 "price_raw", "valid_from")


# ---------------------------------------------------------------- exports


def _export_catalog(spark: SparkSession, store: catalog.CatalogStore) -> str:
    """Write the active catalogue as headed CSV once per run; returns the folder."""
    target = f"{store.root}/export/{store.last_run()['run_id']}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        export.write_csv(store.active().select(*schemas.VERSION_COLUMNS), target)
    return target


def catalog_export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the active catalogue as headed CSV and return it read back."""
    back = export.read_csv(spark, _export_catalog(spark, refreshed_catalog(spark, root)), schemas.VERSION)
    return back.select("product_hash", "product_name", "brand", "price_raw", "price_in_millions", "valid_from",
                       "is_active")


def published(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse with the present catalogue export, run ledger, change log and market view."""
    warehouse = Warehouse(spark, work_dir(spark, "warehouse", fingerprint(LAYOUT, root)))
    tag = input_tag(spark, root, "products_raw", "etl_runs", "changes_log")
    if warehouse.current() != tag:
        store = refreshed_catalog(spark, root)
        exported = export.read_csv(spark, _export_catalog(spark, store), schemas.VERSION)
        warehouse.publish({"products_current": exported, "etl_runs": _runs(spark, root), "changes_log": _changes(spark, root),
                           "market_view": market.market_view(store.active())}, tag)
    return warehouse


def table_sizes(warehouse: Warehouse) -> DataFrame:
    counts = [warehouse.scan(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name in warehouse.tables()]
    return reduce(DataFrame.unionByName, counts)


def warehouse_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the catalogue export, run ledger, change log and market view; returns rows per published table."""
    return table_sizes(published(spark, root))


# ---------------------------------------------------------------- change feeds


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "changes_log")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "etl_runs")


def change_log_prices(spark: SparkSession, root: str) -> DataFrame:
    return changes.change_log_prices(_changes(spark, root))


def _feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Change log, run ledger and market view as published."""
    warehouse = published(spark, root)
    return (warehouse.scan("changes_log"), warehouse.scan("etl_runs"),
            warehouse.scan("market_view", ["product_hash", "product_name", "price_raw"]))


def changes_enriched(spark: SparkSession, root: str) -> DataFrame:
    log, _, view = _feed(spark, root)
    return changes.changes_enriched(log, view)


def new_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return changes.new_arrivals(*_feed(spark, root))


def price_watch(spark: SparkSession, root: str) -> DataFrame:
    return changes.price_watch(*_feed(spark, root))


def change_feed_report(spark: SparkSession, root: str) -> DataFrame:
    return changes.change_feed_report(*_feed(spark, root))


def run_ledger_stats(spark: SparkSession, root: str) -> DataFrame:
    return changes.run_ledger_stats(_runs(spark, root))


def orphan_change_events(spark: SparkSession, root: str) -> DataFrame:
    return changes.orphan_change_events(_changes(spark, root), _runs(spark, root))


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    return changes.latest_run(_runs(spark, root))


# ---------------------------------------------------------------- market reports


def market_view(spark: SparkSession, root: str) -> DataFrame:
    return enriched_view(spark, root, []).select(*VIEW_COLUMNS)


def facet_filter(spark: SparkSession, root: str) -> DataFrame:
    return reports.facet_filter(enriched_view(spark, root, [])).select(*VIEW_COLUMNS)


def selection_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.selection_summary(reports.facet_filter(enriched_view(spark, root, ["ram", "storage"])))


def product_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_list(reports.facet_filter(enriched_view(spark, root)))


def unmatched_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.unmatched_rows(enriched_view(spark, root))


def market_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.market_kpis(enriched_view(spark, root, ["ram"]))


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    return reports.facet_values(enriched_view(spark, root))


def price_bounds(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_bounds(enriched_view(spark, root, []))


def series_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return reports.series_by_brand(enriched_view(spark, root, ["series"]))


def avg_price_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_price_by_brand(enriched_view(spark, root, []))


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_box_stats(enriched_view(spark, root, []))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_outliers(enriched_view(spark, root, []))


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_histogram(enriched_view(spark, root, []))


def modal_price_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.modal_price_band(reports.price_histogram(enriched_view(spark, root, [])))


def auto_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.auto_histogram(enriched_view(spark, root, []))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.value_counts(enriched_view(spark, root))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_share(enriched_view(spark, root, ["gpu_category"]))


def crosstab(spark: SparkSession, root: str) -> DataFrame:
    return reports.crosstab(enriched_view(spark, root))


def median_price_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.median_price_pivot(enriched_view(spark, root, ["processor_category", "gpu_category"]))


def price_ram_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_ram_trend(enriched_view(spark, root, ["ram", "gpu_category"]))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return reports.describe_numeric(enriched_view(spark, root, []))


def unknown_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return reports.unknown_by_brand(enriched_view(spark, root, ["series"]))


def unknown_examples(spark: SparkSession, root: str) -> DataFrame:
    return reports.unknown_examples(enriched_view(spark, root, ["series", "raw_id"]))


def suggest_rules(spark: SparkSession, root: str) -> DataFrame:
    return reports.suggest_rules(enriched_view(spark, root, ["series", "raw_id"]))


def sorted_listings(spark: SparkSession, root: str) -> DataFrame:
    return reports.sorted_listings(enriched_view(spark, root, []))


def paginate(spark: SparkSession, root: str) -> DataFrame:
    return reports.paginate(enriched_view(spark, root, []))


def top_combinations(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_combinations(enriched_view(spark, root, ["processor_category", "gpu_category"]))


def price_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    store = replayed_catalog(spark, root)
    first_run = next((r["run_at"] for r in store.committed()), None)
    return price_series.price_history_backfill(store.versions(), _changes(spark, root), F.lit(first_run).cast("timestamp"))


def cheaper_equivalents(spark: SparkSession, root: str) -> DataFrame:
    return deals.cheaper_equivalents(enriched_view(spark, root, deals.HARDWARE_COLUMNS))


def price_performance_ranking(spark: SparkSession, root: str) -> DataFrame:
    return deals.price_performance_ranking(enriched_view(spark, root, deals.HARDWARE_COLUMNS))


def brand_inference(spark: SparkSession, root: str) -> DataFrame:
    return makers.brand_inference(enriched_view(spark, root, []))


def approx_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_price_quartiles(enriched_view(spark, root, []))


# ---------------------------------------------------------------- streams


def stream_snapshots(spark: SparkSession, root: str) -> DataFrame:
    from .streaming.snapshots import run_snapshot_stream
    base = work_dir(spark, "stream-snapshots", table_tag(spark, root, "products_raw", "snapshot_markers"))
    store = run_snapshot_stream(spark, table_path(root, "products_raw"), table_path(root, "snapshot_markers"), base,
                                enrich=_enricher(spark, root))
    return store.versions().select(*REPLAY_COLUMNS)


def stream_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    from .streaming.pages import run_page_stream
    base = work_dir(spark, "stream-pages", table_tag(spark, root, "listing_pages"))
    return run_page_stream(spark, table_path(root, "listing_pages"), base)


def stream_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts go on when pages are added; new observations change the lowest prices, so alerts then start over."""
    from .streaming.alerts import lowest_prices, run_price_alerts
    base = work_dir(spark, "price-alerts", fingerprint(table_tag(spark, root, "listing_pages"), input_tag(spark, root, "products_raw")))
    lowest = written_once(spark, f"{base}/lowest", "prices", lambda: lowest_prices(replayed_catalog(spark, root).versions()))
    return run_price_alerts(spark, table_path(root, "listing_pages"), spark.read.parquet(lowest), base)
