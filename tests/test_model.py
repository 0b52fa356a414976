"""The split, the scaler and the demand model.

A small model (few, shallow trees) keeps these tests fast; the laws they
check hold for any model size, the default 200 trees of depth 8 included.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pricewise.operators.features import build_features
from pricewise.sources.tables import read_raw


@pytest.fixture(scope="module")
def features(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    sales, catalog, elasticity = (read_raw(spark, root, t) for t in ("sales_transactions", "product_catalog", "price_elasticity"))
    return build_features(sales, catalog, elasticity).cache()


def test_priced_rows_keep_every_row_and_stay_in_factor_range(features):
    from pricewise.plans.batch import price_rows

    class Wide:
        """A stand-in model whose demand crosses every tier."""

        def transform(self, df):
            return df.withColumn("predicted_demand", (F.col("sale_id") % 200).cast("double"))

    priced = price_rows(features, Wide())
    assert priced.count() == features.count()
    bad = priced.where(
        F.col("current_price").isNotNull()
        & (F.col("current_price") > 0)
        & (
            (F.col("recommended_price") < F.col("current_price") * 0.855 - 0.005)
            | (F.col("recommended_price") > F.col("current_price") * 1.2075 + 0.005)
        )
    )
    assert bad.count() == 0


def test_optimized_price_csv_round_trips_exactly(spark, features, data_dir):
    from pricewise.plans.batch import price_rows
    from pricewise.sources.schemas import OPTIMIZED_PRICES
    from pricewise.sources.tables import read_table, write_csv

    class Fixed:
        def transform(self, df):
            return df.withColumn("predicted_demand", F.col("units_sold") * 1.37)

    odd = build_features(
        *(read_raw(spark, f"{data_dir}/odd", t) for t in ("sales_transactions", "product_catalog", "price_elasticity"))
    )
    priced = price_rows(odd, Fixed()).select(*OPTIMIZED_PRICES.fieldNames())
    path = tempfile.mkdtemp(prefix="pricewise-csv-") + "/prices"
    write_csv(priced, path)
    back = read_table(spark, path, OPTIMIZED_PRICES, fmt="csv")
    assert back.schema == OPTIMIZED_PRICES
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, priced.collect()), key=repr)
