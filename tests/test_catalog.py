"""Hand-made rows for the product reports and retention."""

from __future__ import annotations

from belated import schemas
from belated.operators.catalog import retired_product_mentions, top_tried_products, unknown_products
from belated.operators.users import retention
from tests.fixtures import D

DAY = D(2024, 3, 1)


def _partials(spark, rows):
    return spark.createDataFrame([(stage, day, country, "iOS", "lipstick_sku_guid", value, day, count)
                                  for stage, day, country, value, count in rows], schemas.FEATURE_PARTIALS)


def test_every_try_on_counts(spark):
    rows = _partials(spark, [("YMK_Tryout", DAY, "US", "a", 2), ("YMK_Tryout", DAY, None, "A", 3),
                             ("YMK_Tryout", DAY, "US", "b", 4), ("YMK_Save", DAY, "US", "b", 9)])
    got = [(r["rank"], r.value, r.tryout_count) for r in top_tried_products(rows).orderBy("rank").collect()]
    assert got == [(1, "A", 5), (2, "B", 4)]


def test_catalog_gaps_and_retired_products(spark):
    catalog = spark.createDataFrame([("a", "Brand", DAY), ("b", "Brand", None)],
                                    "product_guid string, brand_name string, retired_on date")
    later = D(2024, 3, 5)
    rows = _partials(spark, [("x", DAY, "US", "a", 1), ("x", later, "US", "A", 2), ("x", later, None, "a", 3),
                             ("x", later, "US", "c", 4)])
    assert [tuple(r) for r in retired_product_mentions(rows, catalog).collect()] == [("a", "Brand", DAY, 5, later, later)]
    assert [tuple(r) for r in unknown_products(rows, catalog).collect()] == [("c", 4)]


def test_retention_counts_returns_within_each_horizon(spark):
    days = [("a", 1), ("a", 5), ("b", 1), ("b", 20), ("c", 1), (None, 2), (None, 3)]
    presence = spark.createDataFrame([(D(2024, 3, d), device, D(2024, 3, d)) for device, d in days], schemas.DEVICE_PRESENCE)
    assert sorted(map(tuple, retention(presence).collect())) == [(DAY, 3, 1, 2), (D(2024, 3, 2), 1, 1, 1)]
