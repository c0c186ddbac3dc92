"""Title enrichment against hand-read titles, and its edges."""


from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators.enrich import enrich_brand, enrich_listings

# Titles with their true parts, read off by hand: processor, graphics, RAM, storage, display and series.
GOLDEN = """
Dell Latitude 5420 (Core i7-1185G7, RAM 16GB, SSD 256GB, Intel Iris Xe, 14" FHD) ; Intel Core i7-1185G7 ; Intel Iris Xe Graphics ; 16GB ; 256GB ; 14" ; Latitude
Asus TUF Gaming F15 Core i5-11400H 8GB 512GB SSD RTX 3050 Ti 15.6" ; Intel Core i5-11400H ; NVIDIA GeForce RTX 3050 Ti ; 8GB ; 512GB ; 15.6" ; TUF Gaming
Acer Aspire E14 Core i5-6200U RAM 4GB HDD 1TB GT940M 14 inch ; Intel Core i5-6200U ; NVIDIA GeForce GT 940M ; 4GB ; 1TB ; 14" ; Aspire
Apple MacBook Air M2 8GB 256GB SSD 13.6-inch ; Apple M2 ; Unknown Graphics ; 8GB ; 256GB ; 13.6" ; MacBook Air
Apple MacBook Pro M3 Pro 18GB/512GB 14" ; Apple M3 Pro ; Unknown Graphics ; 18GB ; 512GB ; 14" ; MacBook Pro
Asus Vivobook 14 touchpad numpad Ryzen 5 7530U 8GB SSD 512GB 14" ; AMD Ryzen 5 7530U ; Unknown Graphics ; 8GB ; 512GB ; 14" ; Vivobook
Laptop HP 14s dq5121TU-00018B - Intel Core Ultra 5 125H | 2x8GB | SSD 256GB | Integrated Graphics | 11.6" | Grey ; Intel Core Ultra 5 125H ; Integrated Graphics ; 16GB ; 256GB ; 11.6" ; HP 14s
Acer Swift Go 14 SFG14-72-0000Y3 (Intel Core i7-13620H, RAM 16GB DDR5, SSD 1TB, MX550 2GB, 16" WUXGA) ; Intel Core i7-13620H ; NVIDIA GeForce MX 550 ; 16GB ; 1TB ; 16" ; Swift Go
Asus Vivobook 14 X1404ZA-00003X (Celeron N4500, RAM 24GB, SSD 256GB, MX550 2GB, 14" FHD) ; Intel Celeron N4500 ; NVIDIA GeForce MX 550 ; 24GB ; 256GB ; 14" ; Vivobook
Xiaomi RedmiBook 15 XMA-000152 (Ryzen 5 7535HS, RAM 12GB LPDDR5, SSD 1TB, Intel UHD Graphics, 16" WUXGA) ; AMD Ryzen 5 7535HS ; Intel UHD Graphics ; 12GB ; 1TB ; 16" ; RedmiBook
Zero Book Ultra 0001PC Snapdragon X Elite/8GB DDR4/2TB SSD/Integrated Graphics/15,6" HD ; Snapdragon X Elite ; Integrated Graphics ; 8GB ; 2TB ; 15.6" ; Zero Book
Zenbook 14 OLED 00003U Intel Core i7-13620H/16GB DDR5/HDD 1TB + SSD 256GB/RTX4070/14.0 inch IPS ; Intel Core i7-13620H ; NVIDIA GeForce RTX 4070 ; 16GB ; 1TB ; 14" ; Zenbook
Lenovo LOQ 15 15IRH8-000026 (Ryzen 7 8845HS, RAM 4GB, SSD 256GB, RTX 3050 6GB, 13.3" QHD) ; AMD Ryzen 7 8845HS ; NVIDIA GeForce RTX 3050 ; 4GB ; 256GB ; 13.3" ; LOQ
MSI Thin GF63 12UC-0000HJ (AMD Ryzen 5 7530U, RAM 8GB, HDD 1TB + SSD 256GB, RTX4070, 15.6\x93 FHD\x94) ; AMD Ryzen 5 7530U ; NVIDIA GeForce RTX 4070 ; 8GB ; 1TB ; 15.6" ; MSI Thin
ADVAN Workpro Lite-0000CQ (Pentium Silver N5030, RAM 16GB DDR5, 2TB SSD, RTX 4050 6GB, 15.6" FHD 144Hz) ; Intel Pentium Silver N5030 ; NVIDIA GeForce RTX 4050 ; 16GB ; 2TB ; 15.6" ; Workpro
Laptop Lenovo Yoga Slim 7 14IMH9-0000ZK - Intel Core i7-13620H | 24GB | eMMC 64GB | Intel UHD Graphics | 14" FHD ; Intel Core i7-13620H ; Intel UHD Graphics ; 24GB ; 64GB ; 14" ; Yoga Slim
MSI Prestige 14 AI Evo0000H8 Intel Core Ultra 5 125H 32GB SSD 512GB 15.6" FHD 144Hz OHS 2021 ; Intel Core Ultra 5 125H ; Unknown Graphics ; 32GB ; 512GB ; 15.6" ; Prestige
dell vostro 3430 v3430-0000gf (intel core i7-13620h, ram 32gb, ssd 256gb, radeon rx 6500m, 15.6\x93 fhd\x94) ; Intel Core i7-13620H ; AMD Radeon RX 6500M ; 32GB ; 256GB ; 15.6" ; Vostro
Laptop Microsoft Surface Laptop Go 3 XK1-00017E - Intel N100 | 8GB | 2TB SSD | GTX 1650 4GB | 14" FHD | OHS 2021 ; Intel Processor N100 ; NVIDIA GeForce GTX 1650 ; 8GB ; 2TB ; 14" ; Surface Laptop Go
HP ProBook 440 G10 7L6Y-0001S1 (Intel Core i5-12450H, RAM 4GB, 512GB NVMe, VGA NVIDIA GeForce RTX 2050, 14.0 inch IPS) ; Intel Core i5-12450H ; NVIDIA GeForce RTX 2050 ; 4GB ; 512GB ; 14" ; ProBook
Laptop Acer Nitro V 15 ANV15-51-0000LB - AMD Ryzen AI 9 HX 370 | 16GB DDR5 | HDD 1TB + SSD 256GB | MX550 2GB | 14” 2.8K OLED ; AMD Ryzen AI 9 370 ; NVIDIA GeForce MX 550 ; 16GB ; 1TB ; 14" ; Nitro V
Laptop Asus TUF Gaming A15 FA506NF-0000H9 - AMD Athlon Silver 7120U | 4GB | SSD 1TB | Radeon RX 6500M | 14" FHD | Windows 11 Home ; AMD Athlon Silver 7120U ; AMD Radeon RX 6500M ; 4GB ; 1TB ; 14" ; TUF Gaming
LAPTOP HP OMEN 16 XF0071AX-0000WB - CORE I5-1135G7 | 2X8GB | 512GB NVME | INTEL UHD GRAPHICS | 15,6" HD | SILVER ; Intel Core i5-1135G7 ; Intel UHD Graphics ; 16GB ; 512GB ; 15.6" ; OMEN
Laptop Apple MacBook Air MLY33-00011J - M3 8-core | 4GB | eMMC 64GB | 8-Core GPU | 16" WUXGA | Windows 11 Home ; Apple M3 ; Apple 8-Core GPU ; 4GB ; 64GB ; 16" ; MacBook Air
Samsung Galaxy Book3 NP750-00007T (i9-13980HX, RAM 8GB DDR4, SSD 1TB, AMD Radeon Graphics, 15,6" HD) ; Intel Core i9-13980HX ; AMD Radeon Graphics ; 8GB ; 1TB ; 15.6" ; Galaxy Book3
Acer Aspire 5 A514-56M-0001M6 (Intel Core i7-13620H, RAM 8GB DDR4, 2TB SSD, Intel Arc Graphics, 14.0 inch IPS) ; Intel Core i7-13620H ; Intel Arc Graphics ; 8GB ; 2TB ; 14" ; Aspire
Mouse Wireless Silent Click 0000S4 ; Unknown Processor ; Unknown Graphics ; Unknown RAM ; Unknown Storage ; Unknown ; Unknown
"""


def test_golden_titles(spark):
    rows = [[x.strip() for x in line.split(" ; ")] for line in GOLDEN.strip().splitlines()]
    found = enrich_listings(spark.createDataFrame([(r[0],) for r in rows], "product_name string"))
    found = {r.product_name: [r.processor_detail, r.gpu, r.ram, r.storage, r.display, r.series] for r in found.collect()}
    assert found == {r[0]: r[1:] for r in rows}


def test_categories_follow_the_part_names(spark):
    title = [("Acer Core i5-6200U GT940M",), ("Asus Ryzen AI 9 HX 370 Radeon 780M",), ("Cable",)]
    rows = enrich_listings(spark.createDataFrame(title, "product_name string")).collect()
    assert {(r.processor_category, r.gpu_category) for r in rows} == {
        ("Intel Core i5", "NVIDIA GeForce GT"), ("AMD Ryzen AI", "AMD Integrated Graphics"), ("Unknown Category", "Other GPU")}


def test_enrichment_keeps_every_row_including_null_and_repeated_titles(spark):
    rows = [(1, "Asus Vivobook 14"), (2, "Asus Vivobook 14"), (3, None), (4, "")]
    out = enrich_listings(spark.createDataFrame(rows, "id int, product_name string")).collect()
    assert sorted(r["id"] for r in out) == [1, 2, 3, 4]
    assert {r["id"]: r["brand"] for r in out} == {1: "Asus", 2: "Asus", 3: "Other", 4: "Other"}


def test_brand_edges(spark):
    rows = [(1, "HPLaptop 14"), (2, "legion  7 pro"), (3, "Laptop ADVAN Workpro"), (4, "Acer or Asus"),
            (5, "Asus then Acer"), (6, "  hp victus")]
    got = {r["id"]: r["brand"] for r in enrich_brand(spark.createDataFrame(rows, "id int, product_name string"))
           .collect()}
    assert got == {1: "Other", 2: "Lenovo", 3: "ADVAN", 4: "Acer", 5: "Acer", 6: "HP"}


COLUMNS = ["brand", "series", "processor_detail", "processor_category", "gpu", "gpu_category", "ram", "storage", "display"]


def test_dictionary_lookup_equals_direct_enrichment(spark):
    from shelfwise.operators.enrich import enrich_from_dictionary, title_dictionary
    df = spark.createDataFrame([(i, t) for i, t in enumerate(GOLDEN.strip().splitlines())] + [(99, None)],
                               "id int, product_name string")
    # A dictionary that knows only the first three titles: the rest must be enriched on the fly.
    partial = title_dictionary(df.where("id < 3"))
    direct = {r["id"]: tuple(r[c] for c in COLUMNS) for r in enrich_listings(df).collect()}
    looked_up = {r["id"]: tuple(r[c] for c in COLUMNS) for r in enrich_from_dictionary(df, partial).collect()}
    assert looked_up == direct


def test_lookup_in_a_dictionary_computes_the_rows_once(spark):
    from shelfwise.operators.enrich import enrich_from_dictionary, title_dictionary
    known = title_dictionary(spark.createDataFrame([("Acer Swift 3 8GB",)], "product_name string"))
    rows = spark.range(3).select("id", F.concat(F.lit("Asus Vivobook "), "id").alias("product_name"))
    plan = enrich_from_dictionary(rows, known)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (") == 1
