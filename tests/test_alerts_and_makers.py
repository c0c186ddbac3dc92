"""Price alerts from landing pages and guessed makers, over small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import columns as C
from shelfwise.plans.makers import MIN_LIFT, brand_inference
from shelfwise.rules.brand import BRANDS, brand_expr
from shelfwise.streaming.alerts import lowest_prices, run_price_alerts

DAY = dt.datetime(2025, 9, 1, 10)


def page(page_id, rows, days=0, tail="</table>"):
    cells = "".join(f"<tr><td>{name}</td><td>Rp {price}</td></tr>" for name, price in rows)
    values = {"page_id": page_id, "url": f"u{page_id}", "http_status": 200, "fetched_at": DAY + dt.timedelta(days=days),
              "html": f"<table><tr><th>Name</th><th>Price</th></tr>{cells}{tail}"}
    return tuple(values.get(f.name) for f in schemas.LISTING_PAGES.fields)


def test_alerts_arrive_once_whatever_the_order_of_pages(spark, tmp_path):
    versions = spark.createDataFrame([("Acer One", 9_000_000), ("Acer One", 8_000_000), ("Acer One", 0), ("HP Two", 5_000_000),
                                      ("MSI Three", 200_000_000)], "name string, price_raw long")
    lowest = lowest_prices(versions.withColumn("product_hash", C.product_hash("name")))
    source, base = str(tmp_path / "pages"), str(tmp_path / "job")

    def land(*pages):
        spark.createDataFrame(pages, schemas.LISTING_PAGES).coalesce(1).write.mode("append").parquet(source)
        return run()

    def run():
        found = run_price_alerts(spark, source, lowest, base)
        return sorted((r.crawl_date.day, r.product_name, r.price_raw, r.lowest_before, r.page_id) for r in found.collect())

    # At the lowest price, dearer, without a plausible version or price, and unknown: no alert.
    quiet = [("Acer One", 8_000_000), ("HP Two", 6_000_000), ("MSI Three", 1_000_000), ("HP Two", 100), ("Asus Four", 1)]
    assert land(page(1, quiet), page(2, [], tail="<tr><td>HP Two</td><td>Rp 1000000")) == []
    first = (1, "ACER one", 7_000_000, 8_000_000, 7)
    assert land(page(7, [("ACER  one", 7_000_000), ("Acer One", 7_000_000), ("Acer One", 7_500_000)])) == [first]
    written = spark.read.parquet(f"{base}/alerts").count()
    # A restart, a refetch and a dearer offer add nothing.
    assert run() == [first]
    assert land(page(8, [("Acer One", 7_000_000), ("Acer One", 7_900_000)]), page(9, [])) == [first]
    assert spark.read.parquet(f"{base}/alerts").count() == written
    # An earlier page with the same price names the listing; another day has alerts of its own.
    late = land(page(3, [("Acer one", 7_000_000)]), page(4, [("Acer One", 7_900_000), ("HP Two", 4_000_000)], days=1))
    assert late == [(1, "Acer one", 7_000_000, 8_000_000, 3), (2, "Acer One", 7_900_000, 8_000_000, 4), (2, "HP Two", 4_000_000, 5_000_000, 4)]


def plain_guess(own_words, titles):
    """The same vote in plain Python, over all titles of another wording."""
    others = {(words, brand) for words, brand in titles if words != own_words and brand != "Other"}
    usual, votes = Counter(brand for _, brand in others), Counter()

    def odds(counts, maker):
        return (counts[maker] + 0.5) / (counts.total() - counts[maker] + 0.5)

    for word in own_words:
        held = Counter(brand for words, brand in others if word in words)
        for maker in held:
            if odds(held, maker) > 1 and odds(held, maker) >= MIN_LIFT * odds(usual, maker):
                votes[maker] += round(math.log(odds(held, maker)) * 1_000_000)
    return max(votes, key=lambda maker: (votes[maker], maker), default="Other")


def test_makers_agree_with_a_plain_vote(spark):
    lines = {"Asus": ["Vivobook 14", "Zenbook 13"], "HP": ["Pavilion 14", "Victus 15"], "Acer": ["Swift 14", "Aspire 15"]}
    names = [f"{brand} {line} i{k}/8GB bonus mouse" for brand, found in lines.items() for line in found for k in (3, 5, 7)]
    names += ["Vivobook 14 i5/8GB", "aspire i9", "HP", "", "Mouse 14", "mouse bonus 15", "Laptop asus_ Swift", "Pavilion 14 i3/8GB bonus mouse"]
    view = spark.createDataFrame([(n, n) for n in names], "product_hash string, product_name string").withColumn(
        "brand", brand_expr(F.col("product_name")))
    rows = brand_inference(view).collect()
    listed = {b.lower() for b in BRANDS}
    words = {n: frozenset(re.findall(r"\w+", n.lower())) - listed for n in names}
    titles = [(words[r.product_name], r.brand) for r in rows]
    found = {r.product_name: r.guessed_brand for r in rows}
    assert found == {n: plain_guess(words[n], titles) for n in names}
    assert (found["Vivobook 14 i5/8GB"], found["aspire i9"], found["Mouse 14"], found[""]) == ("Asus", "Acer", "Other", "Other")


def test_naming_a_maker_does_not_change_the_guess(spark):
    rest = [("Asus Vivobook 14 i3", "Asus"), ("Asus Vivobook 15", "Asus"), ("HP Victus 15", "HP"), ("HP Victus 14", "HP"), ("Acer Swift", "Acer")]
    for title, brand in [("Vivobook 14", "Other"), ("HP Vivobook 14", "HP"), ("VIVOBOOK asus 14", "Asus")]:
        view = spark.createDataFrame([(n, n, b) for n, b in [*rest, (title, brand)]], "product_hash string, product_name string, brand string")
        assert brand_inference(view).where(F.col("product_name") == title).first().guessed_brand == "Asus"
    assert brand_inference(view.limit(0)).count() == 0
