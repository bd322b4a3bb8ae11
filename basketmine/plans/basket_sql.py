"""Plain SQL statements of what the basket-line jobs return.

They are written for DuckDB over the same tables, registered as views under
their table names, and are used by the tests as an independent statement of
each result.  Itemsets are found by listing every subset of every distinct
encoded basket instead of level-wise search, and rules are pruned by the
direct "violator" definition instead of level by level.
"""

from __future__ import annotations


def _tokens(table: str, name: str) -> str:
    # Strip U+0000-U+0020 at both ends, then split on space, tab, CR, LF, VT, FF.
    return f"""{name}_raw AS (
  SELECT line_id, src_file, line_no, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS s
  FROM {table}),
{name} AS (
  SELECT line_id, src_file, line_no,
         CASE WHEN s IS NULL OR s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '[ \\t\\r\\n\\v\\f]+') END AS items
  FROM {name}_raw)"""


def model_ctes(support: float = 0.092, repeats: bool = True) -> str:
    """CTEs: btok, thr, fi (frequent items with rank), benc, cb, itemsets, rules, viol, kept."""
    single = (
        "SELECT item, count(*) AS freq FROM (SELECT unnest(items) AS item FROM btok) GROUP BY item"
        if repeats
        else "SELECT item, count(*) AS freq FROM (SELECT DISTINCT line_id, unnest(items) AS item FROM btok) GROUP BY item"
    )
    return f"""WITH RECURSIVE
{_tokens('basket_lines', 'btok')},
thr AS (SELECT count(*) AS n_baskets, CAST({support!r} AS DOUBLE) AS support,
               CAST(ceil(CAST({support!r} AS DOUBLE) * CAST(count(*) AS DOUBLE)) AS BIGINT) AS min_count
        FROM basket_lines),
occ AS ({single}),
fi AS (SELECT item, freq, CAST(row_number() OVER (ORDER BY freq DESC, item) - 1 AS INTEGER) AS item_rank
       FROM occ WHERE freq >= (SELECT min_count FROM thr)),
bx AS (SELECT line_id, unnest(items) AS item FROM btok),
bsets AS (SELECT line_id, list_sort(list_distinct(list(item))) AS items FROM bx SEMI JOIN fi USING (item) GROUP BY line_id),
benc AS (SELECT t.line_id, coalesce(e.items, []::VARCHAR[]) AS items FROM btok t LEFT JOIN bsets e USING (line_id)),
cb AS (SELECT items, count(*) AS w FROM benc WHERE len(items) >= 2 GROUP BY items),
subs(items, w, s, pos) AS (
  SELECT items, w, []::VARCHAR[], 0 FROM cb
  UNION ALL
  SELECT items, w, list_append(s, items[p]), p FROM subs, range(pos + 1, len(items) + 1) t(p)),
multi AS (SELECT s AS items, CAST(sum(w) AS BIGINT) AS freq FROM subs WHERE len(s) >= 2 GROUP BY s
          HAVING sum(w) >= (SELECT min_count FROM thr)),
itemsets AS (SELECT [item] AS items, freq FROM fi UNION ALL SELECT items, freq FROM multi),
zc AS (SELECT items, freq, unnest(items) AS c FROM itemsets WHERE len(items) >= 2),
rules AS (SELECT list_filter(z.items, lambda x: x <> z.c) AS antecedent, z.c AS consequent,
                 CAST(z.freq AS DOUBLE) / CAST(a.freq AS DOUBLE) AS confidence, z.freq AS freq, a.freq AS antecedent_freq
          FROM zc z JOIN itemsets a ON a.items = list_filter(z.items, lambda x: x <> z.c)),
viol AS (SELECT DISTINCT r.antecedent, r.consequent FROM rules r JOIN rules p
           ON p.consequent = r.consequent AND len(p.antecedent) = len(r.antecedent) - 1
          AND list_has_all(r.antecedent, p.antecedent)
         WHERE p.confidence >= r.confidence),
kept AS (SELECT * FROM rules r WHERE NOT EXISTS (
           SELECT 1 FROM viol v WHERE v.consequent = r.consequent AND list_has_all(r.antecedent, v.antecedent))),
ranked AS (SELECT *, CASE WHEN regexp_full_match(consequent, '[0-9]+') THEN 0 ELSE 1 END AS k1,
                  CASE WHEN regexp_full_match(consequent, '[0-9]+') THEN length(ltrim(consequent, '0')) ELSE 0 END AS k2,
                  CASE WHEN regexp_full_match(consequent, '[0-9]+') THEN ltrim(consequent, '0') ELSE '' END AS k3
           FROM kept)"""


def user_ctes() -> str:
    """CTEs after :func:`model_ctes`: utok (with user_id), uenc, answers."""
    return f""",
{_tokens('user_lines', 'utok0')},
utok AS (SELECT row_number() OVER (ORDER BY src_file, line_no, line_id) - 1 AS user_id, line_id, items FROM utok0),
ux AS (SELECT user_id, unnest(items) AS item FROM utok),
usets AS (SELECT user_id, list_sort(list_distinct(list(item))) AS items FROM ux SEMI JOIN fi USING (item) GROUP BY user_id),
uenc AS (SELECT t.user_id, t.line_id, t.items AS tokens, coalesce(e.items, []::VARCHAR[]) AS items
         FROM utok t LEFT JOIN usets e USING (user_id)),
ugroups AS (SELECT items, count(*) AS n_users, min(user_id) AS min_user_id FROM uenc WHERE len(items) > 0 GROUP BY items),
gmatch AS (SELECT g.items, k.consequent AS item, k.confidence, k.antecedent,
                  row_number() OVER (PARTITION BY g.items ORDER BY k.confidence DESC, k.k1, k.k2, k.k3, k.consequent, k.antecedent) AS rn
           FROM ugroups g JOIN ranked k ON list_has_all(g.items, k.antecedent) AND NOT list_contains(g.items, k.consequent)),
gbest AS (SELECT items, item, confidence, antecedent FROM gmatch WHERE rn = 1),
answers AS (SELECT u.user_id, u.line_id, b.item, b.confidence, b.antecedent FROM uenc u LEFT JOIN gbest b ON u.items = b.items)"""


def _basket(select: str, support: float = 0.092, repeats: bool = True) -> str:
    return model_ctes(support, repeats) + "\n" + select


def _users(select: str, support: float = 0.092) -> str:
    return model_ctes(support) + user_ctes() + "\n" + select


SCAN_BASKETS_SQL = "WITH " + _tokens("basket_lines", "btok") + "\nSELECT line_id AS basket_id, items FROM btok"

SCAN_USER_BASKETS_SQL = (
    "WITH "
    + _tokens("user_lines", "utok0")
    + "\nSELECT row_number() OVER (ORDER BY src_file, line_no, line_id) - 1 AS user_id, line_id, items FROM utok0"
)

SUPPORT_THRESHOLD_SQL = _basket("SELECT n_baskets, support, min_count FROM thr")

FREQUENT_ITEMS_SQL = _basket("SELECT item, freq FROM fi")

RANK_ITEMS_SQL = _basket("SELECT item, freq, item_rank FROM fi")

ENCODE_BASKETS_SQL = _basket(
    """SELECT b.line_id AS basket_id,
       coalesce((SELECT list(f.item ORDER BY f.item_rank) FROM fi f WHERE list_contains(b.items, f.item)), []::VARCHAR[]) AS items
FROM benc b"""
)

DECODE_ITEMSETS_SQL = _basket(
    """SELECT (SELECT list(f.item_rank ORDER BY f.item_rank DESC) FROM fi f WHERE list_contains(i.items, f.item)) AS item_ranks,
       (SELECT list(f.item ORDER BY f.item_rank DESC) FROM fi f WHERE list_contains(i.items, f.item)) AS items,
       i.freq
FROM itemsets i"""
)

COMPRESS_BASKETS_SQL = _basket("SELECT items, CAST(w AS BIGINT) AS weight FROM cb")

ITEM_POSTINGS_SQL = _basket(
    """SELECT item, count(*) AS n_baskets, CAST(sum(w) AS BIGINT) AS weight
FROM (SELECT unnest(items) AS item, w FROM cb) GROUP BY item"""
)

FREQUENT_ITEMSETS_SQL = _basket("SELECT items, CAST(len(items) AS INTEGER) AS size, freq FROM itemsets")

FREQUENT_ITEMSETS_DEDUPE_SQL = _basket(
    "SELECT items, CAST(len(items) AS INTEGER) AS size, freq FROM itemsets", repeats=False
)

FREQUENT_PAIRS_SQL = _basket("SELECT items[1] AS item_a, items[2] AS item_b, freq FROM itemsets WHERE len(items) = 2")

COUNT_SUPPORT_SQL = _basket("SELECT items, CAST(len(items) AS INTEGER) AS size, freq FROM multi")

CANDIDATE_ITEMSETS_SQL = _basket(
    """, ext AS (SELECT DISTINCT list_sort(list_append(s.items, f.item)) AS items
            FROM itemsets s JOIN fi f ON NOT list_contains(s.items, f.item) WHERE len(s.items) >= 2),
cand AS (SELECT e.items FROM ext e WHERE (SELECT count(*) FROM itemsets t
           WHERE len(t.items) = len(e.items) - 1 AND list_has_all(e.items, t.items)) = len(e.items))
SELECT [a.item, b.item] AS items, 2 AS size FROM fi a JOIN fi b ON a.item < b.item
UNION ALL SELECT items, CAST(len(items) AS INTEGER) AS size FROM cand"""
)

ASSOCIATION_RULES_SQL = _basket("SELECT antecedent, consequent, confidence, freq, antecedent_freq FROM rules")

PRUNE_RULES_SQL = _basket("SELECT antecedent, consequent, confidence, freq, antecedent_freq FROM kept")

RANK_RULES_SQL = _basket(
    """SELECT antecedent, consequent, confidence,
       CAST(dense_rank() OVER (ORDER BY confidence DESC, k1, k2, k3, consequent) AS INTEGER) AS priority
FROM ranked"""
)

ITEM_COOCCURRENCE_COUNTS_SQL = _basket(
    """SELECT s[1] AS item_a, s[2] AS item_b, CAST(sum(w) AS BIGINT) AS n_baskets FROM subs WHERE len(s) = 2 GROUP BY s"""
)

TOP_PAIRS_PER_ITEM_SQL = _basket(
    """, pairs AS (SELECT s[1] AS a, s[2] AS b, CAST(sum(w) AS BIGINT) AS n FROM subs WHERE len(s) = 2 GROUP BY s),
two_way AS (SELECT a AS item, b AS partner, n FROM pairs UNION ALL SELECT b, a, n FROM pairs),
r AS (SELECT item, partner, n AS n_baskets,
             CAST(row_number() OVER (PARTITION BY item ORDER BY n DESC, partner) AS INTEGER) AS pair_rank FROM two_way)
SELECT * FROM r WHERE pair_rank <= 5"""
)

BASKET_SIZE_PROFILE_SQL = _basket(
    """SELECT 'tokens' AS kind, CAST(len(items) AS INTEGER) AS size, count(*) AS n_baskets FROM btok GROUP BY 2
UNION ALL SELECT 'encoded', CAST(len(items) AS INTEGER), count(*) FROM benc GROUP BY 2"""
)

GROUP_USER_BASKETS_SQL = _users("SELECT items, n_users, min_user_id FROM ugroups")

COLD_USERS_SQL = _users("SELECT user_id, CAST(len(tokens) AS INTEGER) AS n_tokens FROM uenc WHERE len(items) = 0")

BEST_RULE_MATCH_SQL = _users(
    "SELECT g.items, b.item, b.confidence FROM ugroups g LEFT JOIN gbest b ON g.items = b.items"
)

ASSIGN_RECOMMENDATIONS_SQL = _users("SELECT user_id, item FROM answers")

RECOMMEND_SQL = _users("SELECT user_id, item, confidence FROM answers")

RECOMMENDATION_WITH_RULE_SQL = _users("SELECT user_id, item, antecedent, confidence FROM answers")

RECOMMENDATION_SUMMARY_SQL = _users("SELECT item, count(*) AS n_users FROM answers GROUP BY item")

RECOMMENDATION_HIT_RATE_SQL = _users(
    """, lab AS (SELECT a.item, n.next_item FROM answers a JOIN next_purchases n ON n.user_line_id = a.line_id)
SELECT count(*) AS n_labelled, count(item) AS n_answered, count(*) FILTER (WHERE item = next_item) AS n_hits,
       CASE WHEN count(item) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE item = next_item) AS DOUBLE) / count(item) END AS hit_rate,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(item) AS DOUBLE) / count(*) END AS coverage
FROM lab"""
)

RULE_CONSEQUENT_SETS_SQL = _users(
    """, m AS (SELECT g.items, list_sort(list_distinct(list(r.consequent))) AS cons FROM ugroups g
           JOIN rules r ON list_has_all(g.items, r.antecedent) AND NOT list_contains(g.items, r.consequent) GROUP BY g.items)
SELECT u.user_id, coalesce(m.cons, []::VARCHAR[]) AS items FROM uenc u LEFT JOIN m ON u.items = m.items"""
)

NAMED_RULES_SQL = _basket(
    """, ka AS (SELECT antecedent, consequent, generate_subscripts(antecedent, 1) AS pos FROM kept),
names AS (SELECT ka.antecedent, ka.consequent, list(c.item_name ORDER BY ka.pos) AS antecedent_names
          FROM ka LEFT JOIN item_catalog c ON c.item = ka.antecedent[ka.pos] GROUP BY ka.antecedent, ka.consequent)
SELECT k.antecedent, k.consequent, k.confidence, n.antecedent_names,
       c.item_name AS consequent_name, c.department AS consequent_department
FROM kept k JOIN names n ON n.antecedent = k.antecedent AND n.consequent = k.consequent
LEFT JOIN item_catalog c ON c.item = k.consequent"""
)

WRITE_ITEMSETS_SQL = _basket(
    """, l AS (SELECT (SELECT string_agg(f.item, ' ' ORDER BY f.item_rank DESC) FROM fi f WHERE list_contains(i.items, f.item)) AS line FROM itemsets i)
SELECT row_number() OVER (ORDER BY line) - 1 AS line_no, line FROM l"""
)

WRITE_ITEMSETS_WITH_COUNTS_SQL = _basket(
    """, l AS (SELECT (SELECT string_agg(f.item, ' ' ORDER BY f.item_rank DESC) FROM fi f WHERE list_contains(i.items, f.item))
                  || '[' || CAST(i.freq AS VARCHAR) || ']' AS line FROM itemsets i)
SELECT row_number() OVER (ORDER BY line) - 1 AS line_no, line FROM l"""
)

WRITE_RECOMMENDATIONS_SQL = _users("SELECT user_id AS line_no, coalesce(item, '0') AS line FROM answers")

MINE_AND_RECOMMEND_SQL = _users("SELECT user_id, item FROM answers")

SAVE_MODEL_SQL = _basket(
    """SELECT (SELECT string_agg(f.item, ' ' ORDER BY f.item_rank DESC) FROM fi f WHERE list_contains(i.items, f.item))
       || '[' || CAST(i.freq AS VARCHAR) || ']' AS line FROM itemsets i"""
)

LOAD_MODEL_SQL = _basket(
    """SELECT i.items, i.freq, (SELECT max(f.item_rank) FROM fi f WHERE list_contains(i.items, f.item)) AS rank_of_rarest
FROM itemsets i"""
)

LEVELWISE_FREQUENT_ITEMSETS_SQL = _basket("SELECT items, CAST(len(items) AS INTEGER) AS level, freq FROM itemsets")

UNKNOWN_ITEM_QUARANTINE_SQL = (
    "WITH "
    + _tokens("basket_lines", "btok")
    + ",\n"
    + _tokens("user_lines", "utok")
    + """,
unk AS (SELECT 'baskets' AS source, line_id, unnest(items) AS token FROM btok
        UNION ALL SELECT 'users', line_id, unnest(items) FROM utok)
SELECT source, token, count(*) AS n_occurrences, count(DISTINCT line_id) AS n_lines, min(line_id) AS first_line_id
FROM unk WHERE token NOT IN (SELECT item FROM item_catalog) GROUP BY source, token"""
)

CATEGORY_FREQUENT_ITEMSETS_SQL = (
    "WITH RECURSIVE "
    + _tokens("basket_lines", "btok")
    + """,
thr AS (SELECT CAST(ceil(CAST(0.092 AS DOUBLE) * CAST(count(*) AS DOUBLE)) AS BIGINT) AS min_count FROM basket_lines),
dx AS (SELECT DISTINCT t.line_id, c.department AS item
       FROM (SELECT line_id, unnest(items) AS token FROM btok) t JOIN item_catalog c ON c.item = t.token),
fi AS (SELECT item, count(*) AS freq FROM dx GROUP BY item HAVING count(*) >= (SELECT min_count FROM thr)),
sets AS (SELECT line_id, list_sort(list(item)) AS items FROM dx SEMI JOIN fi USING (item) GROUP BY line_id),
cb AS (SELECT items, count(*) AS w FROM sets WHERE len(items) >= 2 GROUP BY items),
subs(items, w, s, pos) AS (
  SELECT items, w, []::VARCHAR[], 0 FROM cb
  UNION ALL
  SELECT items, w, list_append(s, items[p]), p FROM subs, range(pos + 1, len(items) + 1) t(p)),
multi AS (SELECT s AS items, CAST(sum(w) AS BIGINT) AS freq FROM subs WHERE len(s) >= 2 GROUP BY s
          HAVING sum(w) >= (SELECT min_count FROM thr))
SELECT [item] AS departments, 1 AS size, freq FROM fi
UNION ALL SELECT items, CAST(len(items) AS INTEGER), freq FROM multi"""
)

LEVEL_SUMMARY_SQL = _basket(
    """, ext AS (SELECT DISTINCT list_sort(list_append(s.items, f.item)) AS items
            FROM itemsets s JOIN fi f ON NOT list_contains(s.items, f.item) WHERE len(s.items) >= 2),
cand AS (SELECT e.items FROM ext e WHERE (SELECT count(*) FROM itemsets t
           WHERE len(t.items) = len(e.items) - 1 AND list_has_all(e.items, t.items)) = len(e.items)),
cands AS (SELECT 1 AS size, count(DISTINCT item) AS n FROM bx
          UNION ALL SELECT 2, count(*) FROM fi a JOIN fi b ON a.item < b.item HAVING count(*) > 0
          UNION ALL SELECT len(items), count(*) FROM cand GROUP BY len(items)),
per AS (SELECT CAST(c.size AS INTEGER) AS size, c.n AS n_candidates,
               (SELECT count(*) FROM itemsets i WHERE len(i.items) = c.size) AS n_itemsets,
               (SELECT count(*) FROM rules r WHERE len(r.antecedent) + 1 = c.size) AS n_rules,
               (SELECT count(*) FROM kept k WHERE len(k.antecedent) + 1 = c.size) AS n_kept_rules
        FROM cands c)
SELECT * FROM per
UNION ALL SELECT NULL, sum(n_candidates), sum(n_itemsets), sum(n_rules), sum(n_kept_rules) FROM per"""
)

CLOSED_ITEMSETS_SQL = _basket(
    """SELECT items, CAST(len(items) AS INTEGER) AS size, freq,
       NOT EXISTS (SELECT 1 FROM itemsets l WHERE len(l.items) > len(i.items) AND list_has_all(l.items, i.items)) AS is_maximal
FROM itemsets i
WHERE NOT EXISTS (SELECT 1 FROM itemsets l
                  WHERE len(l.items) > len(i.items) AND l.freq = i.freq AND list_has_all(l.items, i.items))""",
    repeats=False,
)

RECOMMEND_BUNDLES_SQL = _users(
    """, brules AS (
  SELECT a.items AS antecedent, CAST(z.freq AS DOUBLE) / CAST(a.freq AS DOUBLE) AS confidence,
         list_sort([CASE WHEN regexp_full_match(x, '[0-9]+')
                         THEN {'k1': 0, 'k2': length(ltrim(x, '0')), 'k3': ltrim(x, '0'), 'item': x}
                         ELSE {'k1': 1, 'k2': 0, 'k3': '', 'item': x} END
                    for x in z.items if NOT list_contains(a.items, x)]) AS bundle
  FROM itemsets z JOIN itemsets a ON len(z.items) >= len(a.items) + 2 AND list_has_all(z.items, a.items)),
bnamed AS (SELECT *, [x.item for x in bundle] AS items FROM brules),
bmatch AS (SELECT g.items AS basket, b.items, b.confidence,
                  row_number() OVER (PARTITION BY g.items ORDER BY b.confidence DESC, len(b.items) DESC, b.bundle) AS rn
           FROM ugroups g JOIN bnamed b ON list_has_all(g.items, b.antecedent) AND NOT list_has_any(g.items, b.items))
SELECT u.user_id, b.items, b.confidence FROM uenc u LEFT JOIN bmatch b ON b.basket = u.items AND b.rn = 1"""
)
