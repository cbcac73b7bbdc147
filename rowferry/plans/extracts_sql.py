"""The results of the jobs in :mod:`rowferry.plans.extracts`, stated as plain SQL.

Each constant is a DuckDB query over the tables registered as views under
their own names. The tests run both and compare, so every statement here is an
independent, row-at-a-time-obvious restatement of what a job returns.
"""

from __future__ import annotations

# Primary keys and foreign keys of the rental-store tables, as declared.
STORE_KEYS = {
    "lang": ["language_id"], "store": ["store_id"], "film": ["film_id"], "renter": ["renter_id"],
    "inventory": ["inventory_id"], "rental": ["rental_id"], "payment": ["payment_id"],
    "push_requests": ["request_id"], "push_lines": ["request_id", "line_no"],
}
STORE_RELATIONS = [
    ("film_language_fk", "lang", ["language_id"], "film", ["language_id"]),
    ("film_original_language_fk", "lang", ["language_id"], "film", ["original_language_id"]),
    ("renter_store_fk", "store", ["store_id"], "renter", ["store_id"]),
    ("inventory_film_fk", "film", ["film_id"], "inventory", ["film_id"]),
    ("inventory_store_fk", "store", ["store_id"], "inventory", ["store_id"]),
    ("rental_inventory_fk", "inventory", ["inventory_id"], "rental", ["inventory_id"]),
    ("rental_renter_fk", "renter", ["renter_id"], "rental", ["renter_id"]),
    ("payment_renter_fk", "renter", ["renter_id"], "payment", ["renter_id"]),
    ("payment_rental_fk", "rental", ["rental_id"], "payment", ["rental_id"]),
]

SCAN_FILM = "SELECT * FROM film"

SELECT_COLUMNS_FILM = "SELECT film_id, title, rating FROM film"

INVENTORY_OF_STORE_1_FILM_11 = "SELECT * FROM inventory WHERE store_id = 1 AND film_id = 11"

RENTALS_OUT_BEFORE_JUNE_2026 = """
SELECT * FROM rental
WHERE return_date IS NULL AND rental_date < TIMESTAMP '2026-06-01 00:00:00'
"""

FIRST_1000_PAYMENTS = "SELECT * FROM payment ORDER BY payment_id LIMIT 1000"

FILM_PG13_LONG_OR_CHEAP = """
SELECT film_id, title, rental_rate, length FROM film
WHERE rating = 'PG-13' AND (length > 120 OR rental_rate < 1)
"""

RENTALS_OF_STORE_1_RENTERS = """
SELECT * FROM rental
WHERE renter_id IN (SELECT renter_id FROM renter WHERE store_id = 1)
"""

PAYMENTS_OF_OPEN_RENTALS = """
SELECT * FROM payment
WHERE rental_id IN (SELECT rental_id FROM rental WHERE return_date IS NULL)
"""

RENTERS_WITH_OPEN_RENTALS = """
SELECT * FROM renter
WHERE renter_id IN (SELECT renter_id FROM rental WHERE return_date IS NULL)
"""

TABLE_DESCRIPTORS = """
WITH c AS (SELECT DISTINCT table_name, ordinal, column_name, type_name, size FROM column_decl)
SELECT c.table_name,
       coalesce(any_value(k.key_columns), []::VARCHAR[]) AS keys,
       list(struct_pack(name := c.column_name, type := c.type_name, size := c.size::INTEGER)
            ORDER BY c.ordinal) AS columns
FROM c LEFT JOIN key_decl k ON k.table_name = c.table_name
GROUP BY c.table_name
"""


def _key_check(table: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE nul), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE NOT nul) AS distinct_keys,
       count(*) FILTER (WHERE NOT nul AND n > 1) AS duplicated_keys,
       coalesce(sum(n) FILTER (WHERE NOT nul AND n > 1), 0)::BIGINT AS rows_in_duplicates,
       (coalesce(sum(n) FILTER (WHERE nul), 0) = 0
        AND count(*) FILTER (WHERE NOT nul AND n > 1) = 0) AS ok
FROM (SELECT {key_list}, ({any_null}) AS nul, count(*) AS n FROM {table} GROUP BY ALL)"""


STORE_KEY_CHECKS = "\nUNION ALL\n".join(_key_check(t, k) for t, k in STORE_KEYS.items())


def _relation_check(name: str, parent: str, pcols: list[str], child: str, ccols: list[str]) -> str:
    live = " AND ".join(f"c.{c} IS NOT NULL" for c in ccols)
    match = " AND ".join(f"p.{p} = c.{c}" for p, c in zip(pcols, ccols))
    ctuple = ", ".join(f"c.{c}" for c in ccols)
    return f"""
SELECT '{name}' AS relation_name, '{parent}' AS parent_table, '{child}' AS child_table,
       count(*) AS child_rows, count(*) FILTER (WHERE orphan) AS orphan_rows,
       count(DISTINCT CASE WHEN orphan THEN key END) AS orphan_keys
FROM (SELECT struct_pack({ctuple}) AS key,
             NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match}) AS orphan
      FROM {child} c WHERE {live})"""


STORE_RELATION_CHECKS = "\nUNION ALL\n".join(_relation_check(*r) for r in STORE_RELATIONS)

RENTAL_DUPLICATE_KEYS = """
WITH d AS (SELECT *, count(*) AS n FROM rental GROUP BY ALL)
SELECT rental_id, sum(n)::BIGINT AS rows, count(*) AS versions,
       min(last_update) AS min_last_update, max(last_update) AS max_last_update
FROM d GROUP BY rental_id HAVING sum(n) > 1
"""

RENTAL_LATEST_VERSIONS = """
SELECT rental_id, rental_date, inventory_id, renter_id, return_date, staff_id, last_update
FROM (SELECT *, row_number() OVER (
          PARTITION BY rental_id
          ORDER BY last_update DESC, return_date DESC NULLS LAST, rental_date DESC,
                   inventory_id DESC, renter_id DESC, staff_id DESC) AS rn
      FROM rental)
WHERE rn = 1
"""

STORE_CASCADE = """
SELECT 'store' AS table_name, 0 AS depth, count(*) AS rows_removed FROM store
UNION ALL SELECT 'renter', 1, count(*) FROM renter
UNION ALL SELECT 'inventory', 1, count(*) FROM inventory
UNION ALL SELECT 'rental', 2, count(*) FROM rental
UNION ALL SELECT 'payment', 2, count(*) FROM payment
"""
