"""Table readers and writers."""

from __future__ import annotations

import json
import os
import tempfile

from pricewise.sources.schemas import PRICE_ELASTICITY, SALES_TRANSACTIONS
from pricewise.sources.tables import read_or, read_table, to_records


def test_csv_scan_coerces_like_a_lenient_reader(spark):
    folder = tempfile.mkdtemp(prefix="pricewise-csv-in-")
    path = os.path.join(folder, "sales.csv")
    # Made-up sales rows with bad numbers, missing-value tokens and an extra column.
    with open(path, "w", encoding="utf-8") as f:
        f.write("sale_id,date,product_id,product_name,department,store_id,base_price,current_price,cost_price,inventory_level,units_sold,revenue,profit,loaded_at,note\n")
        f.write('1,2024-01-06,7,"Tea, green",Drinks,1,10,9.5,5,12.0,3,28.5,13.5,2024-01-07T03:00:00.000001,x\n')
        f.write("2,2024-01-06,7,Tea,NA,1,abc,N/A,5,,7,NaN,1,2024-01-07T03:00:00,\n")
    df = read_table(spark, path, SALES_TRANSACTIONS, fmt="csv")
    assert df.columns == SALES_TRANSACTIONS.fieldNames() + ["note"]
    rows = {r["sale_id"]: r for r in df.collect()}
    assert rows[1]["product_name"] == "Tea, green" and rows[1]["inventory_level"] == 12
    assert rows[1]["loaded_at"].microsecond == 1
    r2 = rows[2]
    assert (r2["department"], r2["base_price"], r2["current_price"], r2["inventory_level"], r2["revenue"]) == (None,) * 5


def test_read_or_falls_back(spark):
    fallback = spark.createDataFrame([], PRICE_ELASTICITY)
    assert read_or(spark, "/nonexistent/pricewise/table", fallback) is fallback


def test_records_keep_nulls(spark):
    df = spark.createDataFrame([(1, None, 2.5)], "line_no long, product_name string, price double")
    row = to_records(df, keep=("line_no",)).first()
    assert row["line_no"] == 1 and json.loads(row["record"]) == {"product_name": None, "price": 2.5}
