"""Plain SQL statements of what the checkout-line jobs return (DuckDB).

Used by the tests as an independent statement of each result: itemsets come
from listing every subset of every distinct encoded basket, rules are pruned
by the direct violator definition.
"""

from __future__ import annotations

def _lines(usable: str = "true") -> str:
    """CTEs: dl (deduplicated lines), cl (with clean item), pb (baskets of the ``usable`` items)."""
    return f"""dl AS (
  SELECT line_key, basket_id, user_id, store_id, item, qty, unit_price, event_ts, ingest_ts, n_deliveries FROM (
    SELECT *, CAST(count(*) OVER (PARTITION BY line_key) AS INTEGER) AS n_deliveries,
           row_number() OVER (PARTITION BY line_key ORDER BY ingest_ts NULLS FIRST, basket_id NULLS FIRST,
             user_id NULLS FIRST, store_id NULLS FIRST, item NULLS FIRST, qty NULLS FIRST,
             unit_price NULLS FIRST, event_ts NULLS FIRST) AS rn
    FROM purchase_lines) WHERE rn = 1),
cl AS (SELECT *, nullif(regexp_replace(item, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS clean_item FROM dl),
pb AS (SELECT basket_id, max(user_id) AS user_id, max(store_id) AS store_id, min(event_ts) AS basket_ts,
              coalesce(list_sort(list_distinct(list(clean_item) FILTER (WHERE clean_item IS NOT NULL AND {usable}))), []::VARCHAR[]) AS items,
              CAST(count(*) AS INTEGER) AS n_lines
       FROM cl GROUP BY basket_id)"""


_LINES = _lines()


def _mining(group: str, support: float, floor: int = 0) -> str:
    """CTEs mining baskets ``pb`` per group expression ``group`` (column g)."""
    return f""",
gb AS (SELECT *, {group} AS g FROM pb),
gthr AS (SELECT g, count(*) AS n_baskets,
                greatest({floor}, CAST(ceil(CAST({support!r} AS DOUBLE) * CAST(count(*) AS DOUBLE)) AS BIGINT)) AS min_count
         FROM gb GROUP BY g),
gx AS (SELECT DISTINCT g, basket_id, unnest(items) AS item FROM gb),
gocc AS (SELECT g, item, count(*) AS freq FROM gx GROUP BY g, item),
gfi AS (SELECT o.g, o.item, o.freq FROM gocc o JOIN gthr t USING (g) WHERE o.freq >= t.min_count),
gsets AS (SELECT g, basket_id, list_sort(list(item)) AS items FROM gx SEMI JOIN gfi USING (g, item) GROUP BY g, basket_id),
gcb AS (SELECT g, items, count(*) AS w FROM gsets WHERE len(items) >= 2 GROUP BY g, items),
gsubs(g, items, w, s, pos) AS (
  SELECT g, items, w, []::VARCHAR[], 0 FROM gcb
  UNION ALL
  SELECT g, items, w, list_append(s, items[p]), p FROM gsubs, range(pos + 1, len(items) + 1) t(p)),
gmulti AS (SELECT s.g, s.s AS items, CAST(sum(s.w) AS BIGINT) AS freq FROM gsubs s JOIN gthr t USING (g)
           WHERE len(s.s) >= 2 GROUP BY s.g, s.s, t.min_count HAVING sum(s.w) >= t.min_count),
gitemsets AS (SELECT g, [item] AS items, CAST(freq AS BIGINT) AS freq FROM gfi UNION ALL SELECT g, items, freq FROM gmulti),
gzc AS (SELECT g, items, freq, unnest(items) AS c FROM gitemsets WHERE len(items) >= 2),
grules AS (SELECT z.g, list_filter(z.items, lambda x: x <> z.c) AS antecedent, z.c AS consequent,
                  CAST(z.freq AS DOUBLE) / CAST(a.freq AS DOUBLE) AS confidence, z.freq AS freq, a.freq AS antecedent_freq
           FROM gzc z JOIN gitemsets a ON a.g = z.g AND a.items = list_filter(z.items, lambda x: x <> z.c)),
gviol AS (SELECT DISTINCT r.g, r.antecedent, r.consequent FROM grules r JOIN grules p
            ON p.g = r.g AND p.consequent = r.consequent AND len(p.antecedent) = len(r.antecedent) - 1
           AND list_has_all(r.antecedent, p.antecedent)
          WHERE p.confidence >= r.confidence),
gkept AS (SELECT * FROM grules r WHERE NOT EXISTS (
            SELECT 1 FROM gviol v WHERE v.g = r.g AND v.consequent = r.consequent AND list_has_all(r.antecedent, v.antecedent)))"""


_MONTH = "CAST(date_trunc('month', timezone('UTC', basket_ts)) AS DATE)"
_DAY = "CAST(timezone('UTC', basket_ts) AS DATE)"


def _with(*parts: str) -> str:
    return "WITH RECURSIVE\n" + "".join(parts) + "\n"


DEDUPE_PURCHASE_LINES_SQL = _with(_LINES) + "SELECT * FROM dl"

PURCHASE_BASKETS_SQL = _with(_LINES) + "SELECT * FROM pb"

PURCHASE_FREQUENT_ITEMSETS_SQL = (
    _with(_LINES, _mining("0", 0.092)) + "SELECT items, CAST(len(items) AS INTEGER) AS size, freq FROM gitemsets"
)

PURCHASE_RULES_SQL = _with(_LINES, _mining("0", 0.092)) + "SELECT antecedent, consequent, confidence, freq FROM gkept"

STORE_FREQUENT_ITEMSETS_SQL = (
    _with(_LINES, _mining("store_id", 0.092, floor=2))
    + "SELECT g AS store_id, items, CAST(len(items) AS INTEGER) AS size, freq FROM gitemsets"
)

MONTHLY_FREQUENT_ITEMSETS_SQL = (
    _with(_LINES, _mining(_MONTH, 0.092))
    + "SELECT g AS month, items, CAST(len(items) AS INTEGER) AS size, freq FROM gitemsets"
)

ITEMSET_SUPPORT_DRIFT_SQL = _with(_LINES, _mining(_MONTH, 0.092)) + """, tracked AS (SELECT DISTINCT items FROM gitemsets),
counts AS (SELECT t.items, m.g, m.n_baskets, m.min_count,
                  (SELECT count(*) FROM gb b WHERE b.g = m.g AND list_has_all(b.items, t.items)) AS freq
           FROM tracked t, gthr m)
SELECT items, g AS month, CAST(freq AS BIGINT) AS freq, CAST(freq AS DOUBLE) / n_baskets AS support,
       freq >= min_count AS frequent FROM counts"""

MONTHLY_RULE_CHANGES_SQL = _with(_LINES, _mining(_MONTH, 0.092)) + """, months AS (SELECT g, lag(g) OVER (ORDER BY g) AS prev FROM gthr),
now_kept AS (SELECT k.g, k.antecedent, k.consequent FROM gkept k JOIN months m ON m.g = k.g WHERE m.prev IS NOT NULL),
before_kept AS (SELECT m.g, k.antecedent, k.consequent FROM gkept k JOIN months m ON m.prev = k.g),
changed AS (
  SELECT g, antecedent, consequent, 'new' AS change FROM (SELECT * FROM now_kept EXCEPT SELECT * FROM before_kept)
  UNION ALL
  SELECT g, antecedent, consequent, 'gone' FROM (SELECT * FROM before_kept EXCEPT SELECT * FROM now_kept))
SELECT c.g AS month, c.antecedent, c.consequent, c.change, r.confidence
FROM changed c LEFT JOIN grules r ON r.g = c.g AND r.antecedent = c.antecedent AND r.consequent = c.consequent"""

DAILY_TOP_ITEMS_PER_STORE_SQL = _with(_LINES) + f""", c AS (
  SELECT store_id, {_DAY} AS day, item, count(*) AS n_baskets
  FROM (SELECT store_id, basket_ts, unnest(items) AS item FROM pb) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id, day ORDER BY n_baskets DESC, item) AS INTEGER) AS item_rank FROM c)
SELECT store_id, day, item_rank, item, n_baskets FROM r WHERE item_rank <= 3"""

RECOMMEND_FROM_LATEST_BASKET_SQL = _with(_LINES, _mining("0", 0.092)) + """, latest AS (
  SELECT * FROM (SELECT user_id, basket_id, items,
                        row_number() OVER (PARTITION BY user_id ORDER BY basket_ts DESC, basket_id DESC) AS rn
                 FROM pb WHERE user_id IS NOT NULL) WHERE rn = 1),
enc AS (SELECT l.user_id, l.basket_id, list_intersect(l.items, (SELECT list(item) FROM gfi)) AS items
        FROM latest l),
m AS (SELECT e.user_id, k.consequent AS item, k.confidence,
             row_number() OVER (PARTITION BY e.user_id ORDER BY k.confidence DESC,
               CASE WHEN regexp_full_match(k.consequent, '[0-9]+') THEN 0 ELSE 1 END,
               CASE WHEN regexp_full_match(k.consequent, '[0-9]+') THEN length(ltrim(k.consequent, '0')) ELSE 0 END,
               CASE WHEN regexp_full_match(k.consequent, '[0-9]+') THEN ltrim(k.consequent, '0') ELSE '' END,
               k.consequent) AS rn
      FROM enc e JOIN gkept k ON list_has_all(e.items, k.antecedent) AND NOT list_contains(e.items, k.consequent))
SELECT l.user_id, l.basket_id, m.item, m.confidence FROM latest l LEFT JOIN m ON m.user_id = l.user_id AND m.rn = 1"""

PURCHASE_LINE_VALIDATION_SQL = _with(_LINES) + """SELECT line_key, basket_id, item AS raw_item,
       CASE WHEN clean_item IS NULL THEN 'null_item' ELSE 'unknown_item' END AS reason
FROM cl WHERE clean_item IS NULL OR clean_item NOT IN (SELECT item FROM item_catalog)"""

UPSERT_LATEST_BASKETS_SQL = _with(_LINES) + """SELECT user_id, basket_id, basket_ts, items FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY basket_ts DESC, basket_id DESC) AS rn
  FROM pb WHERE user_id IS NOT NULL) WHERE rn = 1"""

INCREMENTAL_ITEM_COUNTS_SQL = _with(_LINES) + """SELECT clean_item AS item, count(*) AS n_lines,
       CAST(sum(qty) AS BIGINT) AS units, count(DISTINCT basket_id) AS n_baskets
FROM cl WHERE clean_item IS NOT NULL GROUP BY clean_item"""

PUBLISH_ACCOUNT_OFFERS_SQL = _with(_lines("clean_item IN (SELECT item FROM item_catalog)"), _mining("0", 0.092)) + """, owned AS (
  SELECT user_id, list_distinct(flatten(list(items))) AS items FROM pb WHERE user_id IS NOT NULL GROUP BY user_id),
m AS (SELECT o.user_id, c.item, c.item_name, c.list_price, k.confidence,
             row_number() OVER (PARTITION BY o.user_id ORDER BY k.confidence DESC,
               CASE WHEN regexp_full_match(c.item, '[0-9]+') THEN 0 ELSE 1 END,
               CASE WHEN regexp_full_match(c.item, '[0-9]+') THEN length(ltrim(c.item, '0')) ELSE 0 END,
               CASE WHEN regexp_full_match(c.item, '[0-9]+') THEN ltrim(c.item, '0') ELSE '' END,
               c.item) AS rn
      FROM owned o JOIN gkept k ON list_has_all(o.items, k.antecedent) AND NOT list_contains(o.items, k.consequent)
      JOIN item_catalog c ON c.item = k.consequent AND c.active)
SELECT o.user_id, m.item, m.item_name, m.list_price, m.confidence
FROM owned o LEFT JOIN m ON m.user_id = o.user_id AND m.rn = 1"""
