"""DuckDB SQL stating the restated fact and the trends over it, used to test the Spark jobs.

Each constant is one statement over ``raw_listings`` and ``resent_listings``.
The statements list every day of an interval or a price, which is plain but
far more work than the jobs do.
"""

from __future__ import annotations

from shelfwatch.operators.warehouse_sql import RAW_RECOVERED_CTE, RAW_TRIMMED_CTE, STAGED_ALL_CTE, STAGED_CTE

_EVERY_FILE = "(SELECT * FROM raw_listings UNION ALL BY NAME SELECT * FROM resent_listings)"

_RESTATED = (
    "WITH " + RAW_TRIMMED_CTE.replace("FROM raw_listings", f"FROM {_EVERY_FILE}") + f", {RAW_RECOVERED_CTE}, {STAGED_ALL_CTE}, {STAGED_CTE}, "
    "landed AS (SELECT *, CAST(extracted_at AS DATE) AS full_date FROM staged WHERE price > 0), "
    "winners AS (SELECT * FROM landed QUALIFY row_number() OVER (PARTITION BY product_id, full_date ORDER BY "
    "landed_at DESC, source_file DESC, quantity_sold DESC, price DESC, original_price DESC) = 1), "
    "before AS (SELECT *, lag(full_date) OVER w AS d0, lag(quantity_sold) OVER w AS q0 FROM winners "
    "WINDOW w AS (PARTITION BY product_id ORDER BY full_date)) "
)

RESTATE_FACT_SQL = _RESTATED + (
    "SELECT product_id, full_date, source_file, price, original_price, quantity_sold, CAST(CASE WHEN full_date - d0 <= 30 "
    "AND quantity_sold > q0 THEN quantity_sold - q0 ELSE 0 END AS INTEGER) AS estimated_sold_increment FROM before")

_READINGS = _RESTATED + (
    ", inside AS (SELECT * FROM winners WHERE full_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'), "
    "counted AS (SELECT a.* FROM inside a WHERE quantity_sold > 0 AND NOT EXISTS (SELECT 1 FROM inside b "
    "WHERE b.product_id = a.product_id AND b.full_date < a.full_date AND b.quantity_sold > a.quantity_sold)), "
    "reading AS (SELECT *, lag(full_date) OVER w AS d0, quantity_sold - lag(quantity_sold) OVER w AS units FROM counted "
    "WINDOW w AS (PARTITION BY product_id ORDER BY full_date)), "
    "dates AS (SELECT CAST(unnest(range(min(full_date), max(full_date) + 1, INTERVAL 1 DAY)) AS DATE) AS full_date FROM inside) "
)

SMOOTHED_DAILY_SALES_SQL = _READINGS + (
    "SELECT d.full_date, coalesce(sum(CAST(units AS DOUBLE) / (r.full_date - d0)), 0) AS units, "
    "coalesce(sum(CAST(units AS DOUBLE) * price / (r.full_date - d0)), 0) AS revenue, "
    "coalesce(sum(CASE WHEN r.full_date - d0 > 1 THEN CAST(units AS DOUBLE) / (r.full_date - d0) END), 0) AS gap_units "
    "FROM dates d LEFT JOIN reading r ON d.full_date > r.d0 AND d.full_date <= r.full_date GROUP BY d.full_date")

DISCOUNT_RESPONSE_SQL = _READINGS + (
    ", days AS (SELECT product_id, units, CASE WHEN price < original_price THEN CAST(ceil((original_price - price) * 100 "
    "/ original_price / 10) * 10 AS INTEGER) ELSE 0 END AS discount_band FROM reading WHERE full_date - d0 = 1), "
    "usual AS (SELECT product_id, avg(units) AS usual FROM days WHERE discount_band = 0 GROUP BY product_id) "
    "SELECT discount_band, count(*) AS product_days, avg(units) AS avg_units, avg(usual) AS usual_units, "
    "avg(units) / nullif(avg(usual), 0) AS uplift FROM days JOIN usual USING (product_id) GROUP BY discount_band")

_CATEGORIES = (
    ", category AS (SELECT product_id, category FROM (SELECT product_id, extracted_at, string_split(primary_category_path, '/')[4] "
    "AS category FROM staged) WHERE category IS NOT NULL QUALIFY row_number() OVER "
    "(PARTITION BY product_id ORDER BY extracted_at DESC, category DESC) = 1)"
)

PRICE_INDEX_SQL = _READINGS + _CATEGORIES + (
    ", priced AS (SELECT d.full_date, i.product_id, arg_max(i.price, i.full_date) AS price FROM dates d JOIN inside i "
    "ON i.full_date <= d.full_date AND d.full_date <= i.full_date + 30 GROUP BY 1, 2), "
    "groups AS (SELECT product_id, category FROM category UNION ALL SELECT DISTINCT product_id, 'all' FROM inside), "
    "moves AS (SELECT g.category, p.full_date, count(o.price) AS products, coalesce(avg(ln(p.price / o.price)), 0) AS move "
    "FROM priced p JOIN groups g USING (product_id) LEFT JOIN priced o ON o.product_id = p.product_id "
    "AND o.full_date = p.full_date - 1 GROUP BY 1, 2), "
    "spans AS (SELECT category, min(full_date) AS first FROM moves GROUP BY category) "
    "SELECT d.full_date, s.category, coalesce(m.products, 0) AS products, 100 * exp(sum(coalesce(m.move, 0)) OVER "
    "(PARTITION BY s.category ORDER BY d.full_date)) AS price_index FROM spans s JOIN dates d ON d.full_date >= s.first "
    "LEFT JOIN moves m ON m.category = s.category AND m.full_date = d.full_date")

REVENUE_CHANGE_DRIVERS_SQL = _READINGS + _CATEGORIES + (
    ", weeks AS (SELECT CAST(w AS DATE) AS week FROM (SELECT unnest(range(date_trunc('week', min(full_date)), max(full_date), "
    "INTERVAL 7 DAY)) AS w, min(full_date) AS a, max(full_date) AS b FROM reading) WHERE w >= a AND w + INTERVAL 6 DAY <= b), "
    "sold AS (SELECT product_id, CAST(date_trunc('week', full_date) AS DATE) AS week, sum(units) AS u, sum(units * price) AS r "
    "FROM reading WHERE full_date - d0 <= 30 AND units > 0 GROUP BY 1, 2), "
    "compared AS (SELECT w.week, p.product_id, coalesce(n.u, 0) AS u, coalesce(n.r, 0) AS r, coalesce(o.u, 0) AS u0, coalesce(o.r, 0) AS r0 "
    "FROM weeks w JOIN weeks v ON v.week = w.week - 7 JOIN (SELECT DISTINCT product_id FROM sold) p ON true "
    "LEFT JOIN sold n ON n.product_id = p.product_id AND n.week = w.week "
    "LEFT JOIN sold o ON o.product_id = p.product_id AND o.week = v.week WHERE n.u > 0 OR o.u > 0), "
    "parts AS (SELECT *, CASE WHEN u > 0 AND u0 > 0 THEN (u - u0) * (r0 // u0) END AS volume FROM compared) "
    "SELECT week AS week_start, category, CAST(sum(r0) AS BIGINT) AS previous_revenue, "
    "CAST(coalesce(sum(CASE WHEN u0 = 0 THEN r END), 0) AS BIGINT) AS new_sales, "
    "CAST(coalesce(sum(CASE WHEN u = 0 THEN -r0 END), 0) AS BIGINT) AS lost_sales, "
    "CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume_effect, "
    "CAST(coalesce(sum(CASE WHEN volume IS NOT NULL THEN r - r0 - volume END), 0) AS BIGINT) AS price_effect, "
    "CAST(sum(r) AS BIGINT) AS revenue FROM parts LEFT JOIN category USING (product_id) GROUP BY week, category")
