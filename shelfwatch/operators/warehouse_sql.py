"""DuckDB SQL stating what the warehouse queries return, used to test the Spark jobs.

Each constant is one statement over the input tables registered as views under
their own names (``raw_listings``, ...). DuckDB has no XXH64, so the SQL keeps
natural keys: categories join on their path, deliveries on their key text,
and brands known only by name get a stand-in negative id from DuckDB's own
hash, which groups and joins exactly as the real key does. Queries whose
output is a hashed key have no SQL here.

The statements share common table expressions built below: staged rows,
the daily runs' rows, the replayed fact and the dimensions.
"""

from __future__ import annotations

from shelfwatch.operators.facts import SNAPSHOT_ORDER


def _q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


# characters trimmed from texts: space, tab, newline, carriage return, form feed, vertical tab
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _t(col: str) -> str:
    return f"nullif(trim(CAST({col} AS VARCHAR), {_WS}), '')"


def _field(text: str, key: str) -> str:
    pat = _q(r"""['"]""" + key + r"""['"]\s*:\s*(?:'([^']*)'|"([^"]*)")""")
    return (f"CASE WHEN contains({text}, {_q(key)}) THEN coalesce(nullif(regexp_extract({text}, {pat}, 1), ''), "
            f"nullif(regexp_extract({text}, {pat}, 2), '')) END")


def _badge(text: str, code: str) -> str:
    pat = _q(r"""['"]code['"]\s*:\s*['"]""" + code + r"""['"][^{}]*?['"]text['"]\s*:\s*(?:'([^']*)'|"([^"]*)")""")
    return (f"CASE WHEN contains({text}, {_q(code)}) THEN coalesce(nullif(regexp_extract({text}, {pat}, 1), ''), "
            f"nullif(regexp_extract({text}, {pat}, 2), '')) END")


def _flag(col: str) -> str:
    return f"coalesce(lower({_t(col)}) IN ('true', '1'), false)"


_TEXTS = ["sku", "name", "url_key", "url_path", "thumbnail_url", "origin", "seller_name", "brand_name",
          "primary_category_path", "primary_category_name", "order_route", "freeship_campaign",
          "fastest_delivery_time", "extracted_at", "badges_new", "visible_impression_info", "quantity_sold"]
_FLAGS = ["is_high_price_penalty", "is_top_brand", "is_verified", "is_authentic", "is_hero", "imported",
          "shippable", "is_from_official_store", "is_express_delivery", "is_nextday_delivery"]
_UNKNOWN_TEXTS = ["sku", "name", "url_key", "url_path", "thumbnail_url", "seller_name",
                  "primary_category_path", "primary_category_name", "order_route", "fastest_delivery_time"]

_TIME_TEXT = _q(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
_DATE_DIGITS = _q(r"\d{8}")
_FILE_DIGITS = _q(r"(\d{8})")
_VALUE = _q(r"""['"]value['"]:\s*(\d+)""")

RAW_TRIMMED_CTE = (
    "raw_trimmed AS (SELECT id, seller_id, brand_id AS raw_brand_id, price, original_price, discount, "
    "discount_rate, rating_average, review_count, source_file, landed_at, "
    + ", ".join(f"{_flag(f)} AS {f}" for f in _FLAGS) + ", "
    + ", ".join(f"{_t(c)} AS {c}" for c in _TEXTS) + " FROM raw_listings)"
)

RAW_RECOVERED_CTE = (
    "raw_recovered AS (SELECT *, coalesce(brand_name, "
    f"{_field('visible_impression_info', 'brand_name')}, {_badge('badges_new', 'brand_name')}) AS brand_r, "
    f"coalesce(origin, {_field('visible_impression_info', 'origin')}) AS origin_r FROM raw_trimmed)"
)

STAGED_ALL_CTE = (
    "staged_all AS (SELECT CAST(id AS BIGINT) AS product_id, TRY_CAST(seller_id AS INTEGER) AS seller_id, "
    "coalesce(TRY_CAST(round(raw_brand_id) AS BIGINT), CASE WHEN brand_r IS NOT NULL "
    "THEN -(CAST(hash(lower(brand_r)) % 2147483646 AS BIGINT) + 2) ELSE -1 END) AS brand_id, "
    "coalesce(price, 0) AS price, coalesce(original_price, 0) AS original_price, "
    "coalesce(discount, 0) AS discount, coalesce(CAST(discount_rate AS DOUBLE), 0.0) AS discount_rate, "
    "coalesce(rating_average, 0.0) AS rating_average, coalesce(TRY_CAST(review_count AS INTEGER), 0) AS review_count, "
    f"coalesce(TRY_CAST(CASE WHEN contains(quantity_sold, 'value') THEN regexp_extract(quantity_sold, {_VALUE}, 1) END "
    "AS INTEGER), TRY_CAST(quantity_sold AS INTEGER), 0) AS quantity_sold, "
    + ", ".join(_FLAGS) + ", false AS is_normal_delivery, "
    + ", ".join(f"coalesce({c}, 'unknown') AS {c}" for c in _UNKNOWN_TEXTS) + ", "
    "coalesce(origin_r, 'unknown') AS origin, coalesce(brand_r, 'unknown') AS brand_name, "
    "coalesce(freeship_campaign, 'none') AS freeship_campaign, "
    f"coalesce(CASE WHEN regexp_full_match(extracted_at, {_TIME_TEXT}) THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END, "
    f"CASE WHEN regexp_full_match(extracted_at, {_DATE_DIGITS}) THEN try_strptime(extracted_at, '%Y%m%d') END) AS extracted_at, "
    f"source_file, landed_at, CAST(try_strptime(regexp_extract(source_file, {_FILE_DIGITS}, 1), '%Y%m%d') AS DATE) AS run_date "
    "FROM raw_recovered)"
)

STAGED_CTE = ("staged AS (SELECT * FROM staged_all WHERE product_id IS NOT NULL AND seller_id IS NOT NULL "
              "AND extracted_at IS NOT NULL)")

RUNS_CTE = ("runs AS (SELECT * FROM staged WHERE run_date IS NOT NULL AND CAST(landed_at AS DATE) <= run_date "
            "AND run_date BETWEEN DATE '2026-03-01' AND DATE '2026-04-14')")

_DATE_ID = ("CASE WHEN CAST(extracted_at AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' "
            "THEN CAST(strftime(extracted_at, '%Y%m%d') AS INTEGER) END")

FACT_CTE = (
    "fact_ranked AS (SELECT *, " + _DATE_ID + " AS date_id, "
    "order_route || freeship_campaign || fastest_delivery_time || CAST(is_express_delivery AS VARCHAR) "
    "|| CAST(is_nextday_delivery AS VARCHAR) || 'false' AS delivery_text, "
    "row_number() OVER (PARTITION BY run_date, product_id, extracted_at ORDER BY "
    + ", ".join(f"{c} DESC" for c in SNAPSHOT_ORDER) + ") AS rn "
    "FROM runs WHERE price > 0), "
    "fact_prev AS (SELECT *, CASE WHEN date_id IS NOT NULL THEN arg_max(CASE WHEN date_id IS NOT NULL THEN quantity_sold END, "
    "CASE WHEN date_id IS NOT NULL THEN CAST(CAST(extracted_at AS DATE) - DATE '1970-01-01' AS BIGINT) * 10000000000 "
    "+ quantity_sold END) OVER (PARTITION BY product_id ORDER BY CAST(extracted_at AS DATE) "
    "RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING) END AS prev_q "
    "FROM fact_ranked WHERE rn = 1), "
    "fact AS (SELECT *, CAST(CASE WHEN prev_q IS NOT NULL AND quantity_sold >= prev_q THEN quantity_sold - prev_q "
    "ELSE 0 END AS INTEGER) AS estimated_sold_increment FROM fact_prev)"
)


def _level(col: str, i: int) -> str:
    """The i-th '/'-separated segment, NULL past the end (DuckDB's split_part would give '')."""
    return f"CASE WHEN len(string_split({col}, '/')) >= {i} THEN string_split({col}, '/')[{i}] END"


def _latest(key: str, attrs: list[str], source: str = "staged", order_prefix: str = "") -> str:
    order = f"{order_prefix}extracted_at DESC, product_id ASC, " + ", ".join(f"{a} DESC" for a in attrs)
    return (f"SELECT {key}, {', '.join(attrs)} FROM (SELECT {key}, {', '.join(attrs)}, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) AS rn FROM {source}) WHERE rn = 1")


DIMS_CTE = (
    f"dim_product AS ({_latest('product_id', ['sku', 'name', 'url_key', 'url_path', 'thumbnail_url', 'imported', 'origin', 'shippable'])}), "
    f"dim_seller AS ({_latest('seller_id', ['seller_name', 'is_from_official_store'])}), "
    f"dim_brand AS ({_latest('brand_id', ['brand_name'])}), "
    f"dim_category AS (SELECT primary_category_path, primary_category_name, "
    + _level("primary_category_path", 1) + " AS category_level_1, "
    + _level("primary_category_path", 4) + " AS category_level_4 FROM "
    f"({_latest('primary_category_path', ['primary_category_name'])})), "
    "dim_delivery AS (SELECT order_route || freeship_campaign || fastest_delivery_time || "
    "CAST(is_express_delivery AS VARCHAR) || CAST(is_nextday_delivery AS VARCHAR) || 'false' AS delivery_text, "
    "is_express_delivery, order_route FROM (SELECT DISTINCT is_express_delivery, is_nextday_delivery, "
    "order_route, freeship_campaign, fastest_delivery_time FROM staged)), "
    "dim_date AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date, "
    "dayname(d) AS day_of_week FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d))"
)

REPLAYED_DIM_PRODUCT_CTE = (
    "replayed_dim_product AS ("
    + _latest("product_id", ["sku", "name", "url_key", "url_path", "thumbnail_url", "imported", "origin",
                             "shippable"], source="runs", order_prefix="run_date DESC, ") + ")"
)


def _with(*ctes: str) -> str:
    """A WITH clause over the given common table expressions."""
    return "WITH " + ", ".join(ctes) + " "


_BASE = [RAW_TRIMMED_CTE, RAW_RECOVERED_CTE, STAGED_ALL_CTE, STAGED_CTE, RUNS_CTE, FACT_CTE]
_FULL = _BASE + [DIMS_CTE]

_UNITS = "CAST(coalesce(sum(CAST(f.estimated_sold_increment AS BIGINT)), 0) AS BIGINT)"
_REVENUE = "CAST(coalesce(sum(CAST(f.estimated_sold_increment AS BIGINT) * f.price), 0) AS BIGINT)"

DAILY_SALES_SQL = _with(*_FULL) + (
    f"SELECT d.full_date, {_UNITS} AS daily_units_sold, {_REVENUE} AS estimated_daily_revenue "
    "FROM fact f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.full_date ORDER BY d.full_date")

OBSERVED_PRODUCTS_SQL = _with(*_BASE) + (
    "SELECT CAST(extracted_at AS DATE) AS full_date, count(DISTINCT product_id) AS observed_products "
    "FROM fact GROUP BY 1 ORDER BY 1")

ACTIVE_PRODUCTS_SQL = _with(*_BASE) + (
    "SELECT date_id, count(DISTINCT CASE WHEN estimated_sold_increment > 0 THEN product_id END) AS active_products "
    "FROM fact GROUP BY date_id")

REVENUE_ON_DAY_SQL = _with(*_BASE) + (
    f"SELECT DATE '2026-04-14' AS day, {_REVENUE} AS revenue FROM fact f WHERE f.date_id = 20260414")

UNITS_ON_DAY_SQL = _with(*_BASE) + (
    f"SELECT DATE '2026-04-14' AS day, {_UNITS} AS units FROM fact f WHERE f.date_id = 20260414")

VERIFIED_REVENUE_SHARE_SQL = _with(*_BASE) + (
    f"SELECT is_verified, revenue, CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END "
    f"AS revenue_share FROM (SELECT f.is_verified, {_REVENUE} AS revenue FROM fact f GROUP BY f.is_verified)")

WEEKDAY_SALES_PROFILE_SQL = _with(*_FULL) + (
    "SELECT day_of_week, count(*) AS dates, avg(CAST(u AS DOUBLE)) AS avg_units, avg(CAST(r AS DOUBLE)) AS avg_revenue "
    f"FROM (SELECT d.day_of_week, d.full_date, {_UNITS} AS u, {_REVENUE} AS r FROM fact f "
    "JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.day_of_week, d.full_date) GROUP BY day_of_week")

TOP_PRODUCT_DAYS_SQL = _with(*_FULL) + (
    f"SELECT d.full_date, f.product_id, p.name AS product_name, {_UNITS} AS daily_units_sold, "
    f"{_REVENUE} AS estimated_revenue FROM fact f LEFT JOIN dim_date d ON f.date_id = d.date_id "
    "LEFT JOIN dim_product p ON f.product_id = p.product_id GROUP BY f.date_id, d.full_date, f.product_id, p.name "
    "ORDER BY daily_units_sold DESC, f.date_id ASC, f.product_id ASC LIMIT 20")

TOP_PRODUCTS_SQL = _with(*_FULL) + (
    "SELECT product_id, product_name, units, revenue, CASE WHEN units <> 0 THEN "
    "CAST(trunc(revenue / units) AS BIGINT) END AS avg_price FROM ("
    f"SELECT f.product_id, p.name AS product_name, {_UNITS} AS units, {_REVENUE} AS revenue FROM fact f "
    "LEFT JOIN dim_product p ON f.product_id = p.product_id GROUP BY f.product_id, p.name) "
    "ORDER BY units DESC, product_id ASC LIMIT 20")


def _top_by(label_join: str, labels: str, order_tie: str) -> str:
    return _with(*_FULL) + (
        f"SELECT {labels}, {_REVENUE} AS revenue, {_UNITS} AS units FROM fact f {label_join} "
        f"GROUP BY {labels} ORDER BY revenue DESC, {order_tie} LIMIT 20")


TOP_BRANDS_SQL = _top_by("LEFT JOIN dim_brand b ON f.brand_id = b.brand_id", "b.brand_name",
                         "b.brand_name ASC NULLS LAST")
TOP_SELLERS_SQL = _top_by("LEFT JOIN dim_seller s ON f.seller_id = s.seller_id", "s.seller_name",
                          "s.seller_name ASC NULLS LAST")
TOP_CATEGORIES_SQL = _top_by("LEFT JOIN dim_category c ON f.primary_category_path = c.primary_category_path",
                             "c.primary_category_path, c.primary_category_name",
                             "c.primary_category_path ASC NULLS LAST, c.primary_category_name ASC NULLS LAST")

SALES_BREAKDOWN_SQL = _with(*_FULL) + (
    f"SELECT d.full_date, c.category_level_1, b.brand_name, s.seller_name, {_UNITS} AS daily_units_sold, "
    f"{_REVENUE} AS estimated_daily_revenue FROM fact f LEFT JOIN dim_date d ON f.date_id = d.date_id "
    "LEFT JOIN dim_category c ON f.primary_category_path = c.primary_category_path "
    "LEFT JOIN dim_brand b ON f.brand_id = b.brand_id LEFT JOIN dim_seller s ON f.seller_id = s.seller_id "
    "GROUP BY d.full_date, c.category_level_1, b.brand_name, s.seller_name")

WEIGHTED_AVG_PRICE_SQL = _with(*_FULL) + (
    "SELECT full_date, primary_category_path, units, revenue, CASE WHEN units <> 0 THEN "
    "CAST(trunc(revenue / units) AS BIGINT) END AS avg_price FROM ("
    f"SELECT d.full_date, c.primary_category_path, {_UNITS} AS units, {_REVENUE} AS revenue FROM fact f "
    "LEFT JOIN dim_date d ON f.date_id = d.date_id "
    "LEFT JOIN dim_category c ON f.primary_category_path = c.primary_category_path "
    "GROUP BY d.full_date, c.primary_category_path)")

DELIVERY_MIX_REVENUE_SQL = _with(*_FULL) + (
    "SELECT date_id, is_express_delivery, units, revenue, CASE WHEN sum(revenue) OVER (PARTITION BY date_id) <> 0 "
    "THEN revenue / sum(revenue) OVER (PARTITION BY date_id) END AS revenue_share FROM ("
    f"SELECT f.date_id, x.is_express_delivery, {_UNITS} AS units, {_REVENUE} AS revenue FROM fact f "
    "LEFT JOIN (SELECT delivery_text, bool_and(is_express_delivery) AS is_express_delivery FROM dim_delivery "
    "GROUP BY delivery_text) x ON f.delivery_text = x.delivery_text GROUP BY f.date_id, x.is_express_delivery)")

SELLER_DAILY_SALES_SQL = _with(*_FULL) + (
    f"SELECT f.date_id, f.seller_id, s.seller_name, {_UNITS} AS units, {_REVENUE} AS revenue, "
    "count(DISTINCT f.product_id) AS products FROM fact f LEFT JOIN dim_seller s ON f.seller_id = s.seller_id "
    "GROUP BY f.date_id, f.seller_id, s.seller_name")

BRAND_DAILY_SALES_SQL = _with(*_FULL) + (
    f"SELECT d.full_date, b.brand_name, {_UNITS} AS units, {_REVENUE} AS revenue, "
    "count(DISTINCT p.product_id) FILTER (WHERE p.u > 0) AS selling_products FROM fact f "
    "LEFT JOIN dim_brand b ON f.brand_id = b.brand_id LEFT JOIN dim_date d ON f.date_id = d.date_id "
    "LEFT JOIN (SELECT date_id, brand_id, product_id, sum(estimated_sold_increment) AS u FROM fact "
    "GROUP BY ALL) p ON p.date_id IS NOT DISTINCT FROM f.date_id AND p.brand_id = f.brand_id "
    "AND p.product_id = f.product_id GROUP BY d.full_date, b.brand_name")

DIM_PRODUCT_SQL = _with(*_FULL) + (
    "SELECT *, TIMESTAMP '2026-04-15 06:00:00' AS updated_at FROM dim_product")

DIM_SELLER_SQL = _with(*_FULL) + (
    "SELECT *, TIMESTAMP '2026-04-15 06:00:00' AS updated_at FROM dim_seller")

DIM_PRODUCT_UPSERT_REPLAY_SQL = _with(*(_BASE + [REPLAYED_DIM_PRODUCT_CTE])) + (
    "SELECT p.*, CAST(l.last_run AS TIMESTAMP) + INTERVAL 6 HOURS AS updated_at FROM replayed_dim_product p "
    "JOIN (SELECT product_id, max(run_date) AS last_run FROM runs GROUP BY product_id) l USING (product_id)")

COVERAGE_RATE_SQL = _with(*(_BASE + [REPLAYED_DIM_PRODUCT_CTE])) + (
    "SELECT full_date, observed_products, universe, observed_products / universe AS coverage FROM "
    "(SELECT CAST(extracted_at AS DATE) AS full_date, count(DISTINCT product_id) AS observed_products FROM fact "
    "GROUP BY 1), (SELECT count(*) AS universe FROM replayed_dim_product)")

DAILY_ALERTS_SQL = _with(*(_FULL + [
    REPLAYED_DIM_PRODUCT_CTE,
    "cov AS (SELECT CAST(extracted_at AS DATE) AS full_date, count(DISTINCT product_id) / "
    "(SELECT count(*) FROM replayed_dim_product) AS coverage FROM fact GROUP BY 1)",
    f"rev AS (SELECT d.full_date, {_REVENUE} AS r FROM fact f JOIN dim_date d ON f.date_id = d.date_id "
    "GROUP BY d.full_date)",
    "days AS (SELECT CAST(t.d AS DATE) AS full_date FROM (SELECT min(full_date) AS s, max(full_date) AS e FROM cov), "
    "range(s, e + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))",
    "joined AS (SELECT days.full_date, cov.coverage, rev.r FROM days LEFT JOIN cov USING (full_date) "
    "LEFT JOIN rev USING (full_date))",
    "trail AS (SELECT *, avg(CAST(r AS DOUBLE)) OVER (ORDER BY full_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING "
    "AND INTERVAL 1 DAYS PRECEDING) AS trailing_avg FROM joined)",
])) + (
    "SELECT full_date, coalesce(coverage, 0.0) AS coverage, CAST(coalesce(r, 0) AS BIGINT) AS revenue, trailing_avg, "
    "r IS NULL AS is_missing, coalesce(coverage, 0.0) < 0.6 AS low_coverage, "
    "(trailing_avg IS NOT NULL AND coalesce(r, 0) < 0.5 * trailing_avg) AS revenue_drop FROM trail")

NEW_AND_LOST_PRODUCTS_SQL = _with(*(_BASE + [
    "pdays AS (SELECT DISTINCT product_id, CAST(extracted_at AS DATE) AS full_date FROM fact)",
    "crawl AS (SELECT full_date, lag(full_date) OVER (ORDER BY full_date) AS prev_crawl, "
    "lead(full_date) OVER (ORDER BY full_date) AS next_crawl FROM (SELECT DISTINCT full_date FROM pdays))",
    "seen AS (SELECT p.product_id, p.full_date, lag(p.full_date) OVER w AS prev_seen, "
    "lead(p.full_date) OVER w AS next_seen, c.prev_crawl, c.next_crawl FROM pdays p JOIN crawl c USING (full_date) "
    "WINDOW w AS (PARTITION BY p.product_id ORDER BY p.full_date))",
    "here AS (SELECT full_date, count(*) FILTER (WHERE prev_seen IS NULL) AS new_products, "
    "count(*) FILTER (WHERE prev_seen < prev_crawl) AS returning_products FROM seen GROUP BY full_date)",
    "lost AS (SELECT next_crawl AS full_date, count(*) AS missing_products FROM seen WHERE next_crawl IS NOT NULL "
    "AND (next_seen IS NULL OR next_seen <> next_crawl) GROUP BY next_crawl)",
])) + (
    "SELECT c.full_date, coalesce(new_products, 0) AS new_products, coalesce(returning_products, 0) "
    "AS returning_products, coalesce(missing_products, 0) AS missing_products FROM crawl c "
    "LEFT JOIN here USING (full_date) LEFT JOIN lost USING (full_date)")

FACT_PRODUCT_DAILY_SQL = _with(*(_BASE + [
    "obs AS (SELECT product_id, CAST(extracted_at AS DATE) AS full_date, "
    "sum(CAST(estimated_sold_increment AS BIGINT)) AS increment FROM fact GROUP BY 1, 2)",
    "firsts AS (SELECT product_id, min(full_date) AS first_date FROM obs GROUP BY 1)",
    "dense AS (SELECT product_id, CAST(t.d AS DATE) AS full_date FROM firsts, "
    "range(first_date, DATE '2026-04-15', INTERVAL 1 DAY) t(d))",
    "marked AS (SELECT d.product_id, d.full_date, o.full_date AS seen, o.increment FROM dense d "
    "LEFT JOIN obs o USING (product_id, full_date))",
])) + (
    "SELECT product_id, full_date, seen IS NOT NULL AS is_observed, last_seen_date, "
    "CAST(full_date - last_seen_date AS INTEGER) AS days_since_last_seen, CAST(coalesce(increment, 0) AS BIGINT) "
    "AS increment FROM (SELECT *, max(seen) OVER (PARTITION BY product_id ORDER BY full_date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_seen_date FROM marked)")

STAGING_REJECTS_SQL = _with(RAW_TRIMMED_CTE, RAW_RECOVERED_CTE, STAGED_ALL_CTE) + (
    "SELECT r.id, r.seller_id, r.extracted_at, r.source_file, CASE WHEN r.id IS NULL THEN 'missing_product_id' "
    "WHEN TRY_CAST(r.seller_id AS INTEGER) IS NULL THEN 'bad_seller_id' ELSE 'bad_extracted_at' END AS reason "
    "FROM raw_listings r WHERE r.id IS NULL OR TRY_CAST(r.seller_id AS INTEGER) IS NULL OR "
    f"coalesce(CASE WHEN regexp_full_match({_t('r.extracted_at')}, {_TIME_TEXT}) THEN "
    f"try_strptime({_t('r.extracted_at')}, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match({_t('r.extracted_at')}, "
    f"{_DATE_DIGITS}) THEN try_strptime({_t('r.extracted_at')}, '%Y%m%d') END) IS NULL")

LATE_FILE_REPORT_SQL = (
    f"SELECT source_file, CAST(try_strptime(regexp_extract(source_file, {_FILE_DIGITS}, 1), '%Y%m%d') AS DATE) "
    "AS file_date, CAST(min(landed_at) AS DATE) AS landed_date, CAST(CAST(min(landed_at) AS DATE) - "
    f"CAST(try_strptime(regexp_extract(source_file, {_FILE_DIGITS}, 1), '%Y%m%d') AS DATE) AS INTEGER) AS days_late, "
    "count(*) AS rows FROM raw_listings GROUP BY source_file HAVING file_date < landed_date")

RAW_DUPLICATE_AUDIT_SQL = (
    "WITH distinct_rows AS (SELECT *, count(*) AS n FROM raw_listings GROUP BY ALL), "
    "per_id AS (SELECT source_file, id, sum(n) AS rows, count(*) AS distinct_rows FROM distinct_rows "
    "GROUP BY source_file, id) "
    "SELECT source_file, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(distinct_rows) AS BIGINT) "
    "AS exact_repeats, count(*) FILTER (WHERE id IS NOT NULL AND rows > 1) AS repeated_products, "
    "count(*) FILTER (WHERE id IS NOT NULL AND distinct_rows > 1) AS conflicting_products FROM per_id "
    "GROUP BY source_file")

BRAND_RESOLUTION_AUDIT_SQL = _with(RAW_TRIMMED_CTE, RAW_RECOVERED_CTE) + (
    "SELECT source_file, CASE WHEN raw_brand_id IS NOT NULL THEN 'id' WHEN brand_name IS NOT NULL THEN 'name' "
    f"WHEN {_field('visible_impression_info', 'brand_name')} IS NOT NULL THEN 'impression' "
    f"WHEN {_badge('badges_new', 'brand_name')} IS NOT NULL THEN 'badge' ELSE 'none' END AS source, count(*) AS rows "
    "FROM raw_recovered WHERE id IS NOT NULL AND TRY_CAST(seller_id AS INTEGER) IS NOT NULL AND "
    f"coalesce(CASE WHEN regexp_full_match(extracted_at, {_TIME_TEXT}) THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END, "
    f"CASE WHEN regexp_full_match(extracted_at, {_DATE_DIGITS}) THEN try_strptime(extracted_at, '%Y%m%d') END) IS NOT NULL "
    "GROUP BY 1, 2")

COMPETING_OFFERS_SQL = _with(*_BASE[:4]).rstrip() + (
    ", offers AS (SELECT CAST(extracted_at AS DATE) AS full_date, "
    "trim(regexp_replace(lower(nfc_normalize(name)), '[ \\t\\n\\r\\f\\v]+', ' ', 'g')) AS name_key, seller_id, min(price) AS price "
    "FROM staged WHERE price > 0 AND name <> 'unknown' GROUP BY ALL), "
    "ranged AS (SELECT *, min(price) OVER (PARTITION BY full_date, name_key) AS low FROM offers) "
    "SELECT full_date, name_key, count(*) AS sellers, min(price) AS min_price, max(price) AS max_price, "
    "list(seller_id ORDER BY seller_id) FILTER (price = low) AS cheapest_sellers FROM ranged "
    "GROUP BY full_date, name_key HAVING count(*) >= 2")
