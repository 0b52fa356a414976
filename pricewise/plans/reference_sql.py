"""Reference SQL for the jobs, in DuckDB's dialect.

Each constant states, as plain SQL over the raw tables (registered as views
under their table names), what one job returns.  The tests run the jobs on
Spark and these statements on DuckDB and compare the results as multisets.
Jobs whose output depends on a fitted model have no statement here; their
tests check laws and brute-force equivalents instead.

Conventions: ``NAN_NULL(x)`` turns NaN into NULL and is expanded to a CASE
expression before use (``nullif(x, 'NaN')`` is not reliable for NaN read from
Parquet); ``isodow(d) - 1`` is the Monday-zero weekday; ``IS NOT DISTINCT
FROM`` is the null-safe key comparison; ``_cents`` is the exact half-even
rounding to cents.
"""

from __future__ import annotations


def _expand_nan_null(sql: str) -> str:
    """Rewrite every ``NAN_NULL(expr)`` as ``CASE WHEN isnan(expr) THEN NULL ELSE expr END``."""
    key = "NAN_NULL("
    while key in sql:
        start = sql.rindex(key)
        depth, k = 0, start + len(key) - 1
        while True:
            if sql[k] == "(":
                depth += 1
            elif sql[k] == ")":
                depth -= 1
                if depth == 0:
                    break
            k += 1
        expr = sql[start + len(key):k]
        sql = f"{sql[:start]}(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END){sql[k + 1:]}"
    return sql


def _cents(x: str) -> str:
    """Half-even rounding to cents on the exact binary value of ``x``."""
    y = f"(({x}) * 100.0::DOUBLE)"
    c = f"(({x}) * 134217729.0::DOUBLE)"
    hi = f"({c} - ({c} - ({x})))"
    err = f"(({hi} * 100.0::DOUBLE - {y}) + (({x}) - {hi}) * 100.0::DOUBLE)"
    tie = f"abs({y} - round_even({y}, 0)) = 0.5::DOUBLE"
    return (
        f"(CASE WHEN {tie} AND {err} > 0 THEN {y} + 0.5::DOUBLE "
        f"WHEN {tie} AND {err} < 0 THEN {y} - 0.5::DOUBLE "
        f"ELSE round_even({y}, 0) END / 100.0::DOUBLE)"
    )


def _price_rule(price: str, demand: str, inventory: str, elasticity: str) -> str:
    d = f"NAN_NULL(CAST({demand} AS DOUBLE))"
    i = f"NAN_NULL(CAST({inventory} AS DOUBLE))"
    e = f"NAN_NULL(CAST({elasticity} AS DOUBLE))"
    f1 = (
        f"(CASE WHEN {d} > 150 THEN 1.15::DOUBLE WHEN {d} > 100 THEN 1.10::DOUBLE "
        f"WHEN {d} < 50 THEN 0.90::DOUBLE ELSE 1.0::DOUBLE END)"
    )
    f2 = f"(CASE WHEN {i} < 20 THEN 1.05::DOUBLE ELSE 1.0::DOUBLE END)"
    f3 = f"(CASE WHEN {e} < -2 THEN 0.95::DOUBLE ELSE 1.0::DOUBLE END)"
    return f"(((NAN_NULL(CAST({price} AS DOUBLE)) * {f1}) * {f2}) * {f3})"


SALES_NAN_FREE = """
s AS (
  SELECT sale_id, date, product_id, product_name, department, store_id,
         NAN_NULL(current_price) AS current_price, inventory_level, units_sold,
         NAN_NULL(revenue) AS revenue, NAN_NULL(profit) AS profit, loaded_at
  FROM sales_transactions)"""

CLEAN_SALES = """
cs_distinct AS (SELECT DISTINCT * FROM sales_transactions),
cs AS (
  SELECT sale_id, CAST(substr(date, 1, 10) AS DATE) AS date, product_id, product_name, department,
         store_id, NAN_NULL(base_price) AS base_price,
         NAN_NULL(current_price) AS current_price, cost_price, inventory_level,
         units_sold, NAN_NULL(revenue) AS revenue, NAN_NULL(profit) AS profit,
         loaded_at
  FROM cs_distinct),
clean_sales AS (
  SELECT * FROM cs
  WHERE sale_id IS NOT NULL AND date IS NOT NULL AND product_id IS NOT NULL
    AND product_name IS NOT NULL AND department IS NOT NULL AND store_id IS NOT NULL
    AND base_price IS NOT NULL AND current_price IS NOT NULL AND cost_price IS NOT NULL
    AND NOT isnan(cost_price) AND inventory_level IS NOT NULL AND units_sold IS NOT NULL
    AND revenue IS NOT NULL AND profit IS NOT NULL AND loaded_at IS NOT NULL)"""

CLEAN_CATALOG = """
clean_catalog AS (
  SELECT product_id, product_name, coalesce(department, 'Unknown') AS department, store_id,
         coalesce(aisle, 'Unknown') AS aisle, base_price, cost_price
  FROM (SELECT DISTINCT * FROM product_catalog))"""

CLEAN_ELASTICITY = """
clean_elasticity AS (
  SELECT product_id, coalesce(NAN_NULL(avg_price_elasticity), 0.0::DOUBLE) AS avg_price_elasticity,
         n_weeks, estimated_on
  FROM price_elasticity)"""


def _master_from(sales: str, catalog: str, elasticity: str, name: str = "master") -> str:
    return f"""
{name} AS (
  SELECT s.*, c.aisle, NAN_NULL(c.base_price) AS base_price,
         NAN_NULL(c.cost_price) AS cost_price,
         NAN_NULL(e.avg_price_elasticity) AS avg_price_elasticity,
         s.current_price - NAN_NULL(c.cost_price) AS profit_margin,
         CASE WHEN s.inventory_level < 20 THEN 1 ELSE 0 END AS inventory_risk,
         CASE WHEN s.units_sold > 100 THEN 1 ELSE 0 END AS high_demand
  FROM {sales} s
  LEFT JOIN {catalog} c
    ON s.product_id IS NOT DISTINCT FROM c.product_id
   AND s.product_name IS NOT DISTINCT FROM c.product_name
   AND s.department IS NOT DISTINCT FROM c.department
   AND s.store_id IS NOT DISTINCT FROM c.store_id
  LEFT JOIN (SELECT product_id, avg_price_elasticity FROM {elasticity}) e
    ON s.product_id IS NOT DISTINCT FROM e.product_id)"""


MASTER = _master_from("s", "product_catalog", "price_elasticity")

FEATURES = """
features AS (
  SELECT sale_id, CAST(substr(date, 1, 10) AS DATE) AS date, product_id, product_name, department,
         store_id, current_price, inventory_level, units_sold, revenue, profit, loaded_at, aisle,
         base_price, cost_price, avg_price_elasticity, profit_margin, inventory_risk, high_demand,
         CAST(day(CAST(substr(date, 1, 10) AS DATE)) AS INTEGER) AS day,
         CAST(month(CAST(substr(date, 1, 10) AS DATE)) AS INTEGER) AS month,
         CAST(isodow(CAST(substr(date, 1, 10) AS DATE)) - 1 AS INTEGER) AS day_of_week,
         CASE WHEN isodow(CAST(substr(date, 1, 10) AS DATE)) - 1 >= 5 THEN 1 ELSE 0 END AS weekend,
         base_price - current_price AS discount,
         (base_price - current_price) / nullif(base_price, 0) * 100 AS discount_pct,
         inventory_risk AS low_stock,
         units_sold / nullif(inventory_level + 1, 0) AS inventory_ratio,
         profit_margin AS profit_per_unit,
         CASE WHEN avg_price_elasticity < -1 THEN 1 ELSE 0 END AS high_elasticity,
         CASE WHEN units_sold > 100 THEN 1 ELSE 0 END AS high_sales
  FROM master)"""

BASE = "WITH " + ",".join([SALES_NAN_FREE, MASTER, FEATURES])

OBSERVED_PRICES = f"""
observed AS (
  SELECT sale_id, product_id, store_id, current_price, units_sold, inventory_level,
         avg_price_elasticity, cost_price,
         {_cents(_price_rule('current_price', 'units_sold', 'inventory_level', 'avg_price_elasticity'))}
           AS recommended_price
  FROM features)"""

RAW_TABLE_ROW_COUNTS_SQL = """
SELECT 'product_catalog' AS table_name, count(*) AS row_count FROM product_catalog
UNION ALL SELECT 'price_elasticity', count(*) FROM price_elasticity
UNION ALL SELECT 'demand_forecast', count(*) FROM demand_forecast
UNION ALL SELECT 'sales_transactions', count(*) FROM sales_transactions
UNION ALL SELECT 'transaction_messages', count(*) FROM transaction_messages
UNION ALL SELECT 'live_price_log', count(*) FROM live_price_log"""

MASTER_DATASET_SQL = BASE + "\nSELECT * FROM master"

MASTER_DATASET_CLEANED_SQL = (
    "WITH "
    + ",".join([CLEAN_SALES, CLEAN_CATALOG, CLEAN_ELASTICITY])
    + ","
    + """
cs_master AS (
  SELECT sale_id, date, product_id, product_name, department, store_id, current_price,
         inventory_level, units_sold, revenue, profit, loaded_at FROM clean_sales)"""
    + ","
    + _master_from("cs_master", "clean_catalog", "clean_elasticity")
    + "\nSELECT * FROM master"
)

FEATURE_DATASET_SQL = BASE + "\nSELECT * FROM features"

PRICE_WITH_OBSERVED_DEMAND_SQL = BASE + "," + OBSERVED_PRICES + "\nSELECT * FROM observed"

CLEAN_SALES_TRANSACTIONS_SQL = "WITH " + CLEAN_SALES + "\nSELECT * FROM clean_sales"

CLEAN_PRODUCT_CATALOG_SQL = "WITH " + CLEAN_CATALOG + "\nSELECT * FROM clean_catalog"

CLEAN_PRICE_ELASTICITY_SQL = "WITH " + CLEAN_ELASTICITY + "\nSELECT * FROM clean_elasticity"

FILL_MISSING_FEATURES_SQL = BASE + """
SELECT coalesce(sale_id, 0) AS sale_id, date, coalesce(product_id, 0) AS product_id,
       coalesce(product_name, '0') AS product_name, coalesce(department, '0') AS department,
       coalesce(store_id, 0) AS store_id, coalesce(current_price, 0) AS current_price,
       coalesce(inventory_level, 0) AS inventory_level, coalesce(units_sold, 0) AS units_sold,
       coalesce(revenue, 0) AS revenue, coalesce(profit, 0) AS profit, loaded_at,
       coalesce(aisle, '0') AS aisle, coalesce(base_price, 0) AS base_price,
       coalesce(cost_price, 0) AS cost_price, coalesce(avg_price_elasticity, 0) AS avg_price_elasticity,
       coalesce(profit_margin, 0) AS profit_margin, inventory_risk, high_demand,
       coalesce(day, 0) AS day, coalesce(month, 0) AS month, coalesce(day_of_week, 0) AS day_of_week,
       weekend, coalesce(discount, 0) AS discount, coalesce(discount_pct, 0) AS discount_pct,
       low_stock, coalesce(inventory_ratio, 0) AS inventory_ratio,
       coalesce(profit_per_unit, 0) AS profit_per_unit, high_elasticity, high_sales
FROM features"""

QUARANTINE_SALES_ROWS_SQL = """
WITH g AS (
  SELECT *, count(*) AS n FROM sales_transactions GROUP BY ALL),
repeats AS (
  SELECT sale_id, 'repeat' AS reason FROM (SELECT sale_id, unnest(range(1, n)) FROM g WHERE n > 1)),
missing AS (
  SELECT sale_id, coalesce(
    CASE WHEN sale_id IS NULL THEN 'missing:sale_id' END,
    CASE WHEN date IS NULL THEN 'missing:date' END,
    CASE WHEN product_id IS NULL THEN 'missing:product_id' END,
    CASE WHEN product_name IS NULL THEN 'missing:product_name' END,
    CASE WHEN department IS NULL THEN 'missing:department' END,
    CASE WHEN store_id IS NULL THEN 'missing:store_id' END,
    CASE WHEN base_price IS NULL OR isnan(base_price) THEN 'missing:base_price' END,
    CASE WHEN current_price IS NULL OR isnan(current_price) THEN 'missing:current_price' END,
    CASE WHEN cost_price IS NULL OR isnan(cost_price) THEN 'missing:cost_price' END,
    CASE WHEN inventory_level IS NULL THEN 'missing:inventory_level' END,
    CASE WHEN units_sold IS NULL THEN 'missing:units_sold' END,
    CASE WHEN revenue IS NULL OR isnan(revenue) THEN 'missing:revenue' END,
    CASE WHEN profit IS NULL OR isnan(profit) THEN 'missing:profit' END,
    CASE WHEN loaded_at IS NULL THEN 'missing:loaded_at' END) AS reason
  FROM g)
SELECT * FROM repeats UNION ALL SELECT * FROM missing WHERE reason IS NOT NULL"""

UNMATCHED_SALES_REPORT_SQL = """
WITH cat AS (
  SELECT product_id, product_name, department, store_id, count(*) AS n
  FROM product_catalog GROUP BY ALL),
ela AS (SELECT product_id, count(*) AS n FROM price_elasticity GROUP BY ALL),
m AS (
  SELECT s.sale_id, s.product_id, s.store_id, coalesce(c.n, 0) AS catalog_matches,
         coalesce(e.n, 0) AS elasticity_matches
  FROM sales_transactions s
  LEFT JOIN cat c ON s.product_id IS NOT DISTINCT FROM c.product_id
   AND s.product_name IS NOT DISTINCT FROM c.product_name
   AND s.department IS NOT DISTINCT FROM c.department
   AND s.store_id IS NOT DISTINCT FROM c.store_id
  LEFT JOIN ela e ON s.product_id IS NOT DISTINCT FROM e.product_id)
SELECT * FROM m WHERE catalog_matches <> 1 OR elasticity_matches <> 1"""

JOIN_KEY_CONFLICTS_SQL = """
WITH c AS (SELECT *, count(*) AS n FROM product_catalog GROUP BY ALL),
e AS (SELECT *, count(*) AS n FROM price_elasticity GROUP BY ALL)
SELECT 'product_catalog' AS table_name, product_id, store_id, sum(n) AS row_count,
       count(*) AS distinct_rows
FROM c GROUP BY product_id, store_id HAVING sum(n) > 1
UNION ALL
SELECT 'price_elasticity', product_id, CAST(NULL AS BIGINT), sum(n), count(*)
FROM e GROUP BY product_id HAVING sum(n) > 1"""

PRODUCT_EVENT_DIMENSION_SQL = """
SELECT c.*, coalesce(NAN_NULL(e.avg_price_elasticity), -1.0::DOUBLE) AS avg_price_elasticity
FROM product_catalog c
LEFT JOIN (SELECT product_id, avg_price_elasticity FROM price_elasticity) e
  ON c.product_id IS NOT DISTINCT FROM e.product_id"""

PRODUCT_INVENTORY_RATIO_PROFILE_SQL = BASE + """
SELECT product_id, avg(inventory_ratio) AS avg_inventory_ratio FROM features
WHERE product_id IS NOT NULL GROUP BY product_id
UNION ALL
SELECT NULL, avg(inventory_ratio) FROM features"""

LATEST = """
latest AS (
  SELECT product_id, store_id, week_start,
         arg_max_null(predicted_units, issued_at) AS predicted_units,
         arg_max_null(model_version, issued_at) AS model_version, max(issued_at) AS issued_at
  FROM demand_forecast GROUP BY ALL)"""

LATEST_DEMAND_FORECASTS_SQL = "WITH " + LATEST + "\nSELECT * FROM latest"

FORECAST_PRICE_RECOMMENDATIONS_SQL = (
    "WITH "
    + LATEST
    + f""",
stock AS (
  SELECT product_id, store_id,
         arg_max_null(inventory_level, (CAST(substr(date, 1, 10) AS DATE), sale_id)) AS inventory_level
  FROM sales_transactions WHERE date IS NOT NULL GROUP BY ALL),
priced AS (
  SELECT f.product_id, f.store_id, f.week_start, NAN_NULL(c.base_price) AS current_price,
         NAN_NULL(f.predicted_units) AS predicted_units, st.inventory_level,
         NAN_NULL(e.avg_price_elasticity) AS avg_price_elasticity
  FROM latest f
  JOIN product_catalog c ON c.product_id = f.product_id AND c.store_id = f.store_id
  LEFT JOIN price_elasticity e ON e.product_id = f.product_id
  LEFT JOIN stock st ON st.product_id = f.product_id AND st.store_id = f.store_id)
SELECT *, {_cents(_price_rule('current_price', 'predicted_units', 'inventory_level', 'avg_price_elasticity'))}
  AS recommended_price
FROM priced"""
)

PRICE_RULE_BRANCH_SUMMARY_SQL = BASE + "," + OBSERVED_PRICES + """
SELECT CASE WHEN units_sold > 150 THEN 'high' WHEN units_sold > 100 THEN 'raised'
            WHEN units_sold < 50 THEN 'low' ELSE 'neutral' END AS demand_tier,
       coalesce(inventory_level < 20, false) AS low_stock,
       coalesce(avg_price_elasticity < -2, false) AS elastic,
       count(*) AS row_count,
       avg(CASE WHEN current_price > 0 THEN recommended_price / current_price END) AS avg_factor
FROM observed GROUP BY ALL"""

BELOW_COST_RECOMMENDATIONS_SQL = BASE + "," + OBSERVED_PRICES + """
SELECT sale_id, product_id, store_id, recommended_price, cost_price,
       cost_price - recommended_price AS gap
FROM observed
WHERE recommended_price IS NOT NULL AND cost_price IS NOT NULL AND recommended_price < cost_price"""

SPLIT = """
drawn AS (
  SELECT *, CAST(('0x' || substr(md5(CAST(sale_id AS VARCHAR) || ':42'), 1, 8)) AS UBIGINT) AS draw
  FROM features WHERE units_sold IS NOT NULL),
split AS (
  SELECT * EXCLUDE (draw), CASE WHEN row_number() OVER (ORDER BY draw) <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS subset
  FROM drawn)"""

TRAIN_TEST_SPLIT_SQL = BASE + "," + SPLIT + "\nSELECT sale_id, subset FROM split"


def _scaler_row(name: str, pos: int) -> str:
    v = f"NAN_NULL(CAST({name} AS DOUBLE))"
    return (
        f"SELECT '{name}' AS feature, {pos} AS position, avg({v}) AS mean, "
        f"coalesce(nullif(stddev_pop({v}), 0), 1.0::DOUBLE) AS std FROM split WHERE subset = 'train'"
    )


_INPUTS = (
    "current_price", "inventory_level", "discount_pct", "profit_margin", "avg_price_elasticity",
    "inventory_risk", "weekend", "day_of_week", "month", "inventory_ratio", "profit_per_unit",
)

FIT_FEATURE_SCALER_SQL = (
    BASE + "," + SPLIT + "\n" + "\nUNION ALL ".join(_scaler_row(n, i + 1) for i, n in enumerate(_INPUTS))
)

DASHBOARD_KPIS_SQL = """
SELECT (SELECT count(DISTINCT product_id) FROM sales_transactions) AS product_count,
       count(*) AS message_count,
       coalesce(trunc(avg(NAN_NULL(predicted_demand))), 0)::BIGINT AS avg_demand,
       coalesce(round_even(avg(NAN_NULL(recommended_price)) * 100, 0) / 100, 0.0::DOUBLE) AS avg_price
FROM live_price_log"""

LIVE_FEED_RECORDS_SQL = """
SELECT line_no,
       to_json({'product_id': product_id, 'product_name': product_name,
                'current_price': current_price, 'predicted_demand': predicted_demand,
                'recommended_price': recommended_price, 'avg_price_elasticity': avg_price_elasticity,
                'inventory_risk': inventory_risk, 'timestamp': timestamp})::VARCHAR AS record
FROM live_price_log ORDER BY line_no DESC LIMIT 10"""

DASHBOARD_LIVE_TABLE_SQL = "SELECT * FROM live_price_log ORDER BY line_no DESC LIMIT 20"

DEMAND_TREND_SQL = "SELECT line_no, timestamp, predicted_demand FROM live_price_log"

PRICE_TREND_SQL = "SELECT line_no, timestamp, recommended_price FROM live_price_log"

ELASTICITY_HISTOGRAM_SQL = BASE + """
SELECT floor(avg_price_elasticity / 0.25::DOUBLE) * 0.25::DOUBLE AS bin_start, count(*) AS row_count
FROM master WHERE avg_price_elasticity IS NOT NULL GROUP BY ALL"""

INVENTORY_RISK_BREAKDOWN_SQL = BASE + """
SELECT inventory_risk, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM master GROUP BY ALL"""

PRODUCT_LISTING_SQL = "SELECT product_id, product_name FROM product_catalog"

DEDUPE_LIVE_PRICE_LOG_SQL = """
SELECT min(line_no) AS line_no, product_id, product_name, current_price, predicted_demand,
       recommended_price, avg_price_elasticity, inventory_risk, timestamp
FROM live_price_log
GROUP BY product_id, product_name, current_price, predicted_demand, recommended_price,
         avg_price_elasticity, inventory_risk, timestamp"""

LATEST_LIVE_PRICE_PER_PRODUCT_SQL = """
SELECT product_id, max(line_no) AS line_no, arg_max_null(product_name, line_no) AS product_name,
       arg_max_null(current_price, line_no) AS current_price,
       arg_max_null(predicted_demand, line_no) AS predicted_demand,
       arg_max_null(recommended_price, line_no) AS recommended_price,
       arg_max_null(timestamp, line_no) AS timestamp
FROM live_price_log GROUP BY product_id"""

LIVE_KPIS_STREAMING_SQL = """
SELECT count(*) AS message_count,
       coalesce(trunc(avg(NAN_NULL(predicted_demand))), 0)::BIGINT AS avg_demand,
       coalesce(round_even(avg(NAN_NULL(recommended_price)) * 100, 0) / 100, 0.0::DOUBLE) AS avg_price
FROM live_price_log"""

PUBLISH_SALES_AS_EVENTS_SQL = """
WITH obs AS (
  SELECT product_id, store_id, inventory_level,
         coalesce(round(100 * (NAN_NULL(base_price) - NAN_NULL(current_price))
                        / NAN_NULL(base_price)), 0) AS discount_pct,
         CAST(CAST(substr(date, 1, 10) AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR AS time
  FROM (SELECT DISTINCT * FROM sales_transactions)
  WHERE date IS NOT NULL AND inventory_level IS NOT NULL AND NAN_NULL(base_price) > 0),
dim AS (
  SELECT c.*, coalesce(NAN_NULL(e.avg_price_elasticity), -1.0::DOUBLE) AS elasticity
  FROM product_catalog c LEFT JOIN price_elasticity e ON c.product_id IS NOT DISTINCT FROM e.product_id)
SELECT o.product_id, d.product_name, d.cost_price, d.base_price,
       round_even(d.base_price * (1 - o.discount_pct / 100.0::DOUBLE) * 100, 0) / 100 AS current_price,
       CAST(o.discount_pct AS DOUBLE) AS discount_pct, o.inventory_level,
       d.elasticity AS avg_price_elasticity, CAST(isodow(o.time) - 1 AS INTEGER) AS day_of_week,
       CAST(month(o.time) AS INTEGER) AS month, o.time AS timestamp
FROM obs o JOIN dim d ON d.product_id = o.product_id AND d.store_id = o.store_id"""

LATE_SALES_LOADS_SQL = """
SELECT CAST(date_trunc('month', CAST(loaded_at AS DATE)) AS DATE) AS load_month, count(*) AS rows_loaded,
       count(*) FILTER (WHERE date_diff('day', CAST(substr(date, 1, 10) AS DATE), CAST(loaded_at AS DATE)) > 7) AS late_rows,
       max(date_diff('day', CAST(substr(date, 1, 10) AS DATE), CAST(loaded_at AS DATE))) AS max_delay_days,
       min(CAST(substr(date, 1, 10) AS DATE)) AS earliest_sale_date
FROM sales_transactions GROUP BY ALL"""

_USED_SALES = """
used AS (
  SELECT DISTINCT sale_id, product_id, store_id, CAST(substr(date, 1, 10) AS DATE) AS sold_on,
         CAST(date_trunc('week', CAST(substr(date, 1, 10) AS DATE)) AS DATE) AS week_start, units_sold, NAN_NULL(current_price) AS current_price
  FROM sales_transactions WHERE date IS NOT NULL AND units_sold IS NOT NULL)"""

DEMAND_FEATURES_SQL = f"""
WITH {_USED_SALES},
weeks AS (
  SELECT product_id, store_id, CAST(unnest(generate_series(min(week_start), (SELECT max(week_start) FROM used), INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM used GROUP BY product_id, store_id),
filled AS (
  SELECT w.*, count(u.sale_id) AS n_sales, CAST(coalesce(sum(u.units_sold), 0) AS BIGINT) AS units, avg(u.current_price) AS avg_price
  FROM weeks w LEFT JOIN used u USING (product_id, store_id, week_start) GROUP BY ALL)
SELECT f.*, a.units AS units_last_week,
       (SELECT CASE WHEN count(*) = 4 THEN avg(b.units) END FROM filled b WHERE b.product_id = f.product_id AND b.store_id = f.store_id
          AND b.week_start < f.week_start AND b.week_start >= f.week_start - INTERVAL 28 DAY) AS units_avg_4_weeks,
       y.units AS units_last_year
FROM filled f
LEFT JOIN filled a ON a.product_id = f.product_id AND a.store_id = f.store_id AND a.week_start = f.week_start - INTERVAL 7 DAY
LEFT JOIN filled y ON y.product_id = f.product_id AND y.store_id = f.store_id AND y.week_start = f.week_start - INTERVAL 364 DAY"""

PRICE_ELASTICITY_SQL = f"""
WITH {_USED_SALES},
priced AS (SELECT * FROM used WHERE units_sold > 0 AND current_price > 0 AND isfinite(current_price))
SELECT product_id, round(regr_slope(ln(units_sold), ln(current_price)), 4) AS avg_price_elasticity,
       CAST(count(DISTINCT week_start) AS INTEGER) AS n_weeks, (SELECT max(sold_on) FROM priced) AS estimated_on
FROM priced GROUP BY product_id HAVING count(DISTINCT current_price) > 1"""

PRICE_RULE_REVENUE_IMPACT_SQL = f"""
WITH latest AS (
  SELECT product_id, arg_min(e, (-epoch(CAST(estimated_on AS TIMESTAMP)), -n_weeks, e)) AS e
  FROM (SELECT *, avg_price_elasticity AS e FROM price_elasticity WHERE isfinite(avg_price_elasticity)) GROUP BY product_id),
used AS (
  SELECT s.*, coalesce(l.e, 0) AS e FROM (SELECT DISTINCT * FROM sales_transactions) s LEFT JOIN latest l USING (product_id)
  WHERE date IS NOT NULL AND units_sold IS NOT NULL AND isfinite(cost_price) AND isfinite(current_price) AND current_price > 0),
ruled AS (SELECT *, {_price_rule("current_price", "units_sold", "inventory_level", "e")} AS raw_price FROM used),
priced AS (SELECT *, {_cents("raw_price")} AS new_price FROM ruled),
moved AS (SELECT *, units_sold * pow(new_price / current_price, e) AS new_units FROM priced WHERE new_price <> 0)
SELECT department, CAST(date_trunc('month', CAST(substr(date, 1, 10) AS DATE)) AS DATE) AS month, count(*) AS n_sales,
       sum(current_price * units_sold) AS revenue, sum(new_price * new_units) AS new_revenue,
       sum((current_price - cost_price) * units_sold) AS profit, sum((new_price - cost_price) * new_units) AS new_profit
FROM moved GROUP BY ALL"""

SUBSTITUTE_PRODUCTS_SQL = """
WITH used AS (
  SELECT DISTINCT ON (sale_id) sale_id, product_id, department, units_sold, current_price,
         date_trunc('week', CAST(substr(date, 1, 10) AS DATE)) AS week
  FROM sales_transactions WHERE date IS NOT NULL AND units_sold IS NOT NULL AND isfinite(current_price) AND current_price > 0),
weekly AS (
  SELECT product_id, week, ln(sum(units_sold)) AS u, avg(current_price) AS price, ln(avg(current_price)) AS p
  FROM used GROUP BY ALL HAVING sum(units_sold) > 0),
members AS (SELECT DISTINCT product_id, department FROM used WHERE department IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.product_id, b.product_id AS other_product_id
  FROM members a JOIN members b USING (department) WHERE a.product_id <> b.product_id),
fits AS (
  SELECT product_id, other_product_id, count(*) AS n_weeks, var_pop(a.p) AS aa, var_pop(b.p) AS bb, covar_pop(a.p, b.p) AS ab,
         covar_pop(a.u, a.p) AS ua, covar_pop(a.u, b.p) AS ub
  FROM pairs JOIN weekly a USING (product_id) JOIN weekly b ON b.product_id = other_product_id AND b.week = a.week
  GROUP BY ALL HAVING count(*) >= 26 AND max(a.price) >= 1.01 * min(a.price) AND max(b.price) >= 1.01 * min(b.price))
SELECT product_id, other_product_id, n_weeks, round((ua * bb - ub * ab) / (aa * bb - ab * ab), 4) AS own_elasticity,
       round((ub * aa - ua * ab) / (aa * bb - ab * ab), 4) AS cross_elasticity
FROM fits WHERE ab * ab <= 0.99 * aa * bb"""

_LIKE_NAME = r"lower(trim(regexp_replace({0}, '[\pZ\x09-\x0D\x{{85}}]+', ' ', 'g')))"

REPAIR_SALES_CATALOG_KEYS_SQL = f"""
WITH likes AS (
  SELECT product_id, store_id, {_LIKE_NAME.format("product_name")} AS name_like,
         first(product_name ORDER BY product_name, department NULLS LAST) AS like_name,
         first(department ORDER BY product_name, department NULLS LAST) AS like_department
  FROM product_catalog GROUP BY ALL),
judged AS (
  SELECT s.*, l.like_name, l.like_department, CASE
    WHEN EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = s.product_id AND c.store_id = s.store_id
                 AND c.product_name = s.product_name AND c.department IS NOT DISTINCT FROM s.department) THEN 'matched'
    WHEN l.like_name IS NOT NULL THEN 'repaired' ELSE 'unmatched' END AS status
  FROM sales_transactions s
  LEFT JOIN likes l ON l.product_id = s.product_id AND l.store_id = s.store_id AND l.name_like = {_LIKE_NAME.format("s.product_name")})
SELECT sale_id, product_id, store_id, CASE status WHEN 'repaired' THEN like_name ELSE product_name END AS product_name,
       CASE status WHEN 'repaired' THEN like_department ELSE department END AS department, status
FROM judged"""

LIVE_PRICE_CHANGES_SQL = """
WITH kept AS (
  SELECT min(line_no) AS line_no, product_id, timestamp, recommended_price FROM live_price_log
  WHERE recommended_price IS NOT NULL AND NOT isnan(recommended_price)
  GROUP BY product_id, product_name, current_price, predicted_demand, recommended_price, avg_price_elasticity, inventory_risk, timestamp),
moves AS (SELECT *, lag(recommended_price) OVER (PARTITION BY product_id ORDER BY line_no) AS old_price FROM kept)
SELECT line_no, product_id, timestamp, old_price, recommended_price AS new_price
FROM moves WHERE old_price IS NULL OR old_price <> recommended_price"""

ORACLES: dict[str, str] = {
    "substitute_products": SUBSTITUTE_PRODUCTS_SQL,
    "repair_sales_catalog_keys": REPAIR_SALES_CATALOG_KEYS_SQL,
    "live_price_changes": LIVE_PRICE_CHANGES_SQL,
    "raw_table_row_counts": RAW_TABLE_ROW_COUNTS_SQL,
    "build_master_dataset": MASTER_DATASET_SQL,
    "build_master_dataset_cleaned": MASTER_DATASET_CLEANED_SQL,
    "build_feature_dataset": FEATURE_DATASET_SQL,
    "price_with_observed_demand": PRICE_WITH_OBSERVED_DEMAND_SQL,
    "clean_sales_transactions": CLEAN_SALES_TRANSACTIONS_SQL,
    "quarantine_sales_rows": QUARANTINE_SALES_ROWS_SQL,
    "clean_product_catalog": CLEAN_PRODUCT_CATALOG_SQL,
    "clean_price_elasticity": CLEAN_PRICE_ELASTICITY_SQL,
    "fill_missing_features": FILL_MISSING_FEATURES_SQL,
    "unmatched_sales_report": UNMATCHED_SALES_REPORT_SQL,
    "join_key_conflicts": JOIN_KEY_CONFLICTS_SQL,
    "product_event_dimension": PRODUCT_EVENT_DIMENSION_SQL,
    "product_inventory_ratio_profile": PRODUCT_INVENTORY_RATIO_PROFILE_SQL,
    "latest_demand_forecasts": LATEST_DEMAND_FORECASTS_SQL,
    "forecast_price_recommendations": FORECAST_PRICE_RECOMMENDATIONS_SQL,
    "price_rule_branch_summary": PRICE_RULE_BRANCH_SUMMARY_SQL,
    "below_cost_recommendations": BELOW_COST_RECOMMENDATIONS_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "fit_feature_scaler": FIT_FEATURE_SCALER_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "live_feed_records": LIVE_FEED_RECORDS_SQL,
    "dashboard_live_table": DASHBOARD_LIVE_TABLE_SQL,
    "demand_trend": DEMAND_TREND_SQL,
    "price_trend": PRICE_TREND_SQL,
    "elasticity_histogram": ELASTICITY_HISTOGRAM_SQL,
    "inventory_risk_breakdown": INVENTORY_RISK_BREAKDOWN_SQL,
    "product_listing": PRODUCT_LISTING_SQL,
    "dedupe_live_price_log": DEDUPE_LIVE_PRICE_LOG_SQL,
    "latest_live_price_per_product": LATEST_LIVE_PRICE_PER_PRODUCT_SQL,
    "live_kpis_streaming": LIVE_KPIS_STREAMING_SQL,
    "publish_sales_as_events": PUBLISH_SALES_AS_EVENTS_SQL,
    "late_sales_loads": LATE_SALES_LOADS_SQL,
    "build_demand_features": DEMAND_FEATURES_SQL,
    "price_rule_revenue_impact": PRICE_RULE_REVENUE_IMPACT_SQL,
    "estimate_price_elasticity": PRICE_ELASTICITY_SQL,
}
ORACLES = {name: _expand_nan_null(sql) for name, sql in ORACLES.items()}
