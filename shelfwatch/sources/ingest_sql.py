"""DuckDB SQL stating what the crawl-ingest queries return, used to test the Spark jobs.

Each constant is one statement over ``listing_pages`` and ``category_edges``
registered as views under their names.
"""

from __future__ import annotations

_CHILDREN = ("children AS (SELECT DISTINCT parent_id, category_id FROM category_edges WHERE status = 200 "
             "AND category_id IS NOT NULL AND category_id <> 0 AND parent_id IS NOT NULL)")

# Reachable nodes: a recursive walk with set semantics, so cycles end.
_REACHED = ("reached(category_id) AS (SELECT CAST(7700 AS BIGINT) UNION "
            "SELECT c.category_id FROM reached r JOIN children c ON c.parent_id = r.category_id)")

CATEGORY_LEAVES_SQL = (
    f"WITH RECURSIVE {_CHILDREN}, {_REACHED} "
    "SELECT category_id FROM reached WHERE category_id NOT IN (SELECT parent_id FROM children)"
)

CATEGORY_CLOSURE_SQL = (
    f"WITH RECURSIVE {_CHILDREN}, {_REACHED}, "
    "n AS (SELECT count(*) AS k FROM reached), "
    "paths(ancestor_id, category_id, distance) AS (SELECT category_id, category_id, 0 FROM reached UNION "
    "SELECT p.ancestor_id, c.category_id, p.distance + 1 FROM paths p JOIN children c ON c.parent_id = p.category_id "
    "WHERE p.distance < (SELECT k FROM n)) "
    "SELECT ancestor_id, category_id, CAST(min(distance) AS INTEGER) AS distance, "
    "category_id NOT IN (SELECT parent_id FROM children) AS is_leaf FROM paths GROUP BY ancestor_id, category_id"
)

_GOOD = ("(status = 200 AND TRY_CAST(body AS JSON) IS NOT NULL AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' "
         "AND json_type(TRY_CAST(body AS JSON), '$.data') = 'ARRAY' "
         "AND json_array_length(TRY_CAST(body AS JSON), '$.data') > 0)")

_KEPT = (
    f"good AS (SELECT * FROM listing_pages WHERE {_GOOD} AND page >= 1), "
    "first_good AS (SELECT run_id, category_id, page, arg_min(request_id, (fetched_at, request_id)) AS request_id "
    "FROM good GROUP BY run_id, category_id, page), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, category_id ORDER BY page) AS rk FROM first_good), "
    "kept AS (SELECT run_id, category_id, page, request_id FROM ranked WHERE page = rk AND page <= 50), "
    "entries AS (SELECT k.run_id, k.category_id, k.page, CAST(e.idx - 1 AS INTEGER) AS position, e.entry "
    "FROM kept k JOIN listing_pages p USING (request_id), "
    "unnest(CAST(json_extract(TRY_CAST(p.body AS JSON), '$.data') AS JSON[])) WITH ORDINALITY AS e(entry, idx))"
)


def _typed(path: str, json_type: str, cast: str) -> str:
    return (f"CASE WHEN json_type(entry, '{path}') IN ({json_type}) THEN "
            f"CAST(json_extract_string(entry, '{path}') AS {cast}) END")


_ENTRY_COLUMNS = (
    "run_id, category_id, page, position, "
    + _typed("$.id", "'BIGINT', 'UBIGINT'", "BIGINT") + " AS product_id, "
    + _typed("$.name", "'VARCHAR'", "VARCHAR") + " AS name, "
    + _typed("$.seller_id", "'BIGINT', 'UBIGINT'", "BIGINT") + " AS seller_id, "
    + _typed("$.price", "'BIGINT', 'UBIGINT'", "BIGINT") + " AS price, "
    + _typed("$.quantity_sold.value", "'BIGINT', 'UBIGINT'", "BIGINT") + " AS quantity_sold_value"
)

LISTING_PAGE_PRODUCTS_SQL = f"WITH {_KEPT} SELECT {_ENTRY_COLUMNS} FROM entries"

CRAWL_DAY_PRODUCTS_SQL = (
    f"WITH RECURSIVE {_CHILDREN}, {_REACHED}, "
    "leaves AS (SELECT category_id FROM reached WHERE category_id NOT IN (SELECT parent_id FROM children)), "
    f"{_KEPT}, flat AS (SELECT {_ENTRY_COLUMNS} FROM entries), "
    "in_leaves AS (SELECT * FROM flat WHERE category_id IN (SELECT category_id FROM leaves)), "
    "before AS (SELECT run_id, count(*) AS entries_before FROM in_leaves GROUP BY run_id), "
    "firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, product_id ORDER BY category_id, "
    "page, position) AS rn FROM in_leaves WHERE product_id IS NOT NULL) WHERE rn = 1), "
    "after AS (SELECT run_id, count(*) AS entries_after FROM firsts GROUP BY run_id), "
    "dates AS (SELECT run_id, strftime(min(fetched_at), '%Y%m%d') AS extracted_at FROM listing_pages GROUP BY run_id) "
    "SELECT f.run_id, f.product_id, f.category_id, f.page, f.position, f.name, f.seller_id, f.price, "
    "f.quantity_sold_value, d.extracted_at, b.entries_before, a.entries_after FROM firsts f "
    "LEFT JOIN dates d USING (run_id) LEFT JOIN before b USING (run_id) LEFT JOIN after a USING (run_id)"
)

_PARSED_LEN = ("CASE WHEN TRY_CAST(body AS JSON) IS NOT NULL AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' "
               "AND json_type(TRY_CAST(body AS JSON), '$.data') = 'ARRAY' "
               "THEN json_array_length(TRY_CAST(body AS JSON), '$.data') END")

CRAWL_AUDIT_SQL = (
    f"SELECT run_id, category_id, status, count(*) AS pages, count(*) FILTER (WHERE {_PARSED_LEN} IS NULL) "
    f"AS unparsable_pages, CAST(coalesce(sum({_PARSED_LEN}), 0) AS BIGINT) AS products, max(page) AS max_page "
    "FROM listing_pages GROUP BY run_id, category_id, status"
)
