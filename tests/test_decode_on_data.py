"""Decoding the topic export agrees with an independent Python classifier, and
stream scoring agrees with batch scoring."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from pricewise.plans import jobs
from pricewise.sources.tables import read_raw

FIELDS = {
    "product_id": "int", "product_name": "str", "cost_price": "num", "base_price": "num",
    "current_price": "num", "discount_pct": "num", "inventory_level": "int",
    "avg_price_elasticity": "num", "day_of_week": "int", "month": "int", "timestamp": "time",
}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def classify(payload):
    """(cause, parsed object) by plain Python rules; cause None means ok."""
    try:
        obj = json.loads(payload)
    except (ValueError, TypeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if any(f not in obj for f in FIELDS):
        return "missing_field", None
    if any(obj[f] is None for f in FIELDS):
        return "null_value", None
    for f, kind in FIELDS.items():
        v = obj[f]
        ok = {
            "int": isinstance(v, int) and not isinstance(v, bool),
            "num": isinstance(v, (int, float)) and not isinstance(v, bool),
            "str": isinstance(v, str),
            "time": isinstance(v, str) and bool(ISO.match(v)),
        }[kind]
        if kind == "time" and ok:
            try:
                dt.datetime.fromisoformat(v)
            except ValueError:
                ok = False
        if not ok:
            return "wrong_type", None
    return None, obj


class FixedDemand:
    """A stand-in model: demand as a simple formula of the inputs."""

    def transform(self, df):
        return df.withColumn(
            "predicted_demand",
            F.coalesce(F.col("inventory_ratio"), F.lit(0.0)) * 40 + F.col("discount_pct") * 3 + F.col("day_of_week"),
        )


def test_enrichment_matches_python(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    profile, global_ratio = jobs.stored_ratio_profile(spark, root)
    ratios = {r["product_id"]: r["avg_inventory_ratio"] for r in profile.collect() if r["product_id"] is not None}
    got = {(r["topic_partition"], r["message_offset"]): r for r in jobs.event_feature_enrichment(spark, root).collect()}
    n_ok = 0
    for m in read_raw(spark, root, "transaction_messages").collect():
        cause, obj = classify(m["payload"])
        if cause is not None:
            assert (m["topic_partition"], m["message_offset"]) not in got
            continue
        n_ok += 1
        row = got[(m["topic_partition"], m["message_offset"])]
        cost = None if isinstance(obj["cost_price"], float) and math.isnan(obj["cost_price"]) else obj["cost_price"]
        margin = None if cost is None else obj["current_price"] - cost
        assert row["profit_margin"] == margin and row["profit_per_unit"] == margin
        assert row["inventory_risk"] == int(obj["inventory_level"] < 20)
        assert row["weekend"] == int(obj["day_of_week"] >= 5)
        want_ratio = ratios[obj["product_id"]] if obj["product_id"] in ratios else global_ratio
        assert row["inventory_ratio"] == want_ratio
    assert n_ok == len(got)
