"""Reference SQL (DuckDB dialect) stating what the ledger jobs return.

Each constant is a self-contained query over the raw tables registered as
views under their own names (compras, custos, recebimentos, vendas, caixa,
lojas, planilhas). The tests run them in DuckDB and compare with the Spark
jobs of :mod:`cafebooks.plans.jobs` of the same name. They are written
independently of the Spark code: correlated subqueries and FILTER clauses
instead of the jobs' semi joins and conditional sums.
"""

from __future__ import annotations

from cafebooks.functions.text import WHITE_SPACE_CLASS as _WS

RANGE_START = "2024-04-25 00:00:00"
RANGE_END = "2024-05-18 00:00:00"
CUTOFF = "2025-01-01 00:00:00"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _amount(x: str) -> str:
    t = _trim(x)
    return (f"CASE WHEN regexp_full_match({t}, '-?[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END")


def _current(table: str, cutoff: str | None = None) -> str:
    known = f" WHERE loaded_at <= TIMESTAMP '{cutoff}'" if cutoff else ""
    return (f"(SELECT DISTINCT r.* FROM (SELECT * FROM {table}{known}) r "
            f"WHERE r.loaded_at = (SELECT max(x.loaded_at) FROM {table} x "
            f"WHERE x.source_file = r.source_file{known.replace('WHERE', 'AND')}))")


def _entries(cutoff: str | None = None) -> str:
    return f"""entries AS (
  SELECT store_id, 'purchase' AS kind, source_file, row_num, loaded_at, data AS ts,
         tipo AS category, itens AS item, TRY_CAST(quantidade AS DECIMAL(18,3)) AS quantity,
         {_amount('total')} AS amount
  FROM {_current('compras', cutoff)}
  UNION ALL
  SELECT store_id, 'cost', source_file, row_num, loaded_at, data, tipo, NULL, NULL,
         {_amount('valor')} FROM {_current('custos', cutoff)}
  UNION ALL
  SELECT store_id, 'receipt', source_file, row_num, loaded_at, data, fonte, NULL, NULL,
         {_amount('valor')} FROM {_current('recebimentos', cutoff)}
  UNION ALL
  SELECT store_id, 'sale', source_file, row_num, loaded_at, data, NULL, NULL, NULL,
         {_amount('total')} FROM {_current('vendas', cutoff)}
),
dated AS (
  SELECT *, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         CAST(ts AS DATE) AS d
  FROM entries WHERE ts IS NOT NULL
)"""


_WITH = "WITH " + _entries()


def _sum(kind: str) -> str:
    return f"CAST(COALESCE(SUM(amount) FILTER (WHERE kind = '{kind}'), 0) AS DECIMAL(28,2))"


_MONTH_FIGURES = f"""figures AS (
  SELECT store_id, year, month,
         {_sum('purchase')} AS purchases, {_sum('cost')} AS costs,
         {_sum('receipt')} AS receipts, {_sum('sale')} AS sales,
         COUNT(*) FILTER (WHERE kind = 'purchase') AS purchase_rows,
         COUNT(*) FILTER (WHERE kind IN ('purchase', 'cost', 'receipt')) AS cash_rows
  FROM dated GROUP BY store_id, year, month
)"""

_BALANCE = "CAST(receipts - purchases - costs AS DECIMAL(28,2))"


def _monthly_balance_body(prefix: str) -> str:
    return f"""{prefix},
{_MONTH_FIGURES}
SELECT store_id, year, month, purchases, costs, receipts, {_BALANCE} AS balance
FROM figures f
WHERE cash_rows > 0
  AND EXISTS (SELECT 1 FROM dated p WHERE p.kind = 'purchase'
              AND p.store_id = f.store_id AND p.year = f.year)"""


MONTHLY_BALANCE_SQL = _monthly_balance_body(_WITH)

MONTHLY_BALANCE_AS_OF_SQL = _monthly_balance_body("WITH " + _entries(CUTOFF))

BALANCE_GROWTH_SQL = f"""WITH mb AS ({MONTHLY_BALANCE_SQL}),
prev AS (
  SELECT a.*, (SELECT b.balance FROM mb b WHERE b.store_id = a.store_id AND b.year = a.year
               AND b.month < a.month ORDER BY b.month DESC LIMIT 1) AS pb
  FROM mb a
)
SELECT store_id, year, month, purchases, costs, receipts, balance,
       CAST(balance - pb AS DECIMAL(28,2)) AS delta,
       CASE WHEN pb IS NULL THEN NULL WHEN pb = 0 THEN 0.0
            ELSE CAST(balance - pb AS DOUBLE) / CAST(abs(pb) AS DOUBLE) * 100 END AS growth_pct
FROM prev"""

MONTHLY_CLOSING_SQL = f"""{_WITH},
{_MONTH_FIGURES}
SELECT store_id, year, month, purchases, costs, receipts, {_BALANCE} AS balance
FROM figures WHERE purchase_rows > 0"""

MONTHLY_OUTFLOW_SQL = f"""{_WITH},
{_MONTH_FIGURES}
SELECT store_id, year, month, purchases, costs,
       CAST(purchases + costs AS DECIMAL(28,2)) AS outflow
FROM figures WHERE purchase_rows > 0"""

MONTHLY_PROFIT_SQL = f"""{_WITH},
{_MONTH_FIGURES}
SELECT store_id, year, month, purchases, sales, costs,
       CAST(sales - purchases - costs AS DECIMAL(28,2)) AS profit
FROM figures WHERE purchase_rows > 0"""

ANNUAL_CLOSING_SQL = f"""{_WITH},
y AS (
  SELECT store_id, year, {_sum('purchase')} AS purchases, {_sum('cost')} AS costs,
         {_sum('receipt')} AS receipts, COUNT(*) FILTER (WHERE kind = 'purchase') AS n
  FROM dated GROUP BY store_id, year
)
SELECT store_id, year, purchases, costs, receipts, {_BALANCE} AS balance FROM y WHERE n > 0"""

PERIOD_CLOSING_SQL = f"""{_WITH},
r AS (
  SELECT store_id, {_sum('purchase')} AS purchases, {_sum('cost')} AS costs,
         {_sum('receipt')} AS receipts, COUNT(*) FILTER (WHERE kind = 'purchase') AS n
  FROM entries
  WHERE ts >= TIMESTAMP '{RANGE_START}' AND ts <= TIMESTAMP '{RANGE_END}'
  GROUP BY store_id
)
SELECT store_id, purchases, costs, receipts, {_BALANCE} AS balance FROM r WHERE n > 0"""

PROFIT_CLOSING_SQL = f"""WITH mp AS ({MONTHLY_PROFIT_SQL})
SELECT store_id, CAST(SUM(purchases) AS DECIMAL(28,2)) AS purchases,
       CAST(SUM(sales) AS DECIMAL(28,2)) AS sales, CAST(SUM(costs) AS DECIMAL(28,2)) AS costs,
       CAST(SUM(profit) AS DECIMAL(28,2)) AS profit
FROM mp GROUP BY store_id"""

CLOSING_TO_LONG_SQL = f"""WITH ac AS ({ANNUAL_CLOSING_SQL})
SELECT store_id, year, 'purchases' AS label, purchases AS value FROM ac
UNION ALL SELECT store_id, year, 'costs', costs FROM ac
UNION ALL SELECT store_id, year, 'receipts', receipts FROM ac
UNION ALL SELECT store_id, year, 'balance', balance FROM ac"""

CLOSING_COMPOSITION_SQL = f"""WITH ac AS ({ANNUAL_CLOSING_SQL}),
w AS (SELECT *, purchases + costs + receipts + abs(balance) AS whole FROM ac),
l AS (
  SELECT store_id, year, 'purchases' AS label, purchases AS value, whole FROM w
  UNION ALL SELECT store_id, year, 'costs', costs, whole FROM w
  UNION ALL SELECT store_id, year, 'receipts', receipts, whole FROM w
  UNION ALL SELECT store_id, year, 'balance', abs(balance), whole FROM w
)
SELECT store_id, year, label, CAST(value AS DECIMAL(28,2)) AS value,
       CAST(value AS DOUBLE) / CAST(whole AS DOUBLE) * 100 AS pct
FROM l WHERE whole <> 0"""

MONTHLY_SPEND_SHARE_SQL = f"""WITH mo AS ({MONTHLY_OUTFLOW_SQL}),
t AS (SELECT store_id, SUM(outflow) AS s FROM mo GROUP BY store_id)
SELECT mo.store_id, year, month, outflow AS spend,
       CAST(outflow AS DOUBLE) / NULLIF(CAST(t.s AS DOUBLE), 0) * 100 AS pct
FROM mo JOIN t USING (store_id)"""

PEAK_MONTHS_SQL = f"""WITH mp AS ({MONTHLY_PROFIT_SQL}),
l AS (
  SELECT store_id, year, month, 'outflow' AS metric, purchases + costs AS value FROM mp
  UNION ALL SELECT store_id, year, month, 'profit', profit FROM mp
  UNION ALL SELECT store_id, year, month, 'sales', sales FROM mp
  UNION ALL SELECT store_id, year, month, 'costs', costs FROM mp
),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, metric
                                   ORDER BY value DESC, year, month) AS rn FROM l)
SELECT store_id, metric, year, month, CAST(value AS DECIMAL(28,2)) AS value FROM r WHERE rn = 1"""

PURCHASE_YEARS_SQL = f"""{_WITH},
y AS (SELECT DISTINCT store_id, year FROM dated WHERE kind = 'purchase')
SELECT store_id, year, year = max(year) OVER (PARTITION BY store_id) AS is_latest FROM y"""

WEEK_KEYS_SQL = f"""{_WITH}
SELECT source_file, row_num, store_id, year, month,
       CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS monday_week,
       CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
       CAST(d - CAST(isodow(d) % 7 AS INTEGER) AS DATE) AS sunday_week,
       CAST(d - CAST(isodow(d) AS INTEGER) AS DATE) AS prior_sunday_week
FROM dated WHERE kind = 'purchase'"""

MONTHLY_TOTALS_SQL = f"""{_WITH}
SELECT store_id, kind AS ledger, year, month,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total
FROM dated GROUP BY store_id, kind, year, month"""

LEDGER_GRAND_TOTALS_SQL = f"""{_WITH}
SELECT store_id, kind AS ledger, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total,
       COUNT(*) AS entries
FROM entries GROUP BY store_id, kind"""

SPEND_BY_CATEGORY_SQL = f"""{_WITH}
SELECT store_id, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM entries WHERE kind = 'purchase' AND category IS NOT NULL GROUP BY store_id, category"""

SPEND_BY_ITEM_SQL = f"""{_WITH}
SELECT store_id, {_trim('item')} AS item, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM entries WHERE kind = 'purchase' AND item IS NOT NULL GROUP BY ALL"""


def _monthly_by(kind: str) -> str:
    return f"""{_WITH}
SELECT store_id, year, month, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM dated WHERE kind = '{kind}' AND category IS NOT NULL GROUP BY store_id, year, month, category"""


MONTHLY_PURCHASES_BY_CATEGORY_SQL = _monthly_by("purchase")
MONTHLY_COSTS_BY_TYPE_SQL = _monthly_by("cost")
MONTHLY_RECEIPTS_BY_SOURCE_SQL = _monthly_by("receipt")

_SUNDAY = "CAST(d - CAST(isodow(d) % 7 AS INTEGER) AS DATE)"
_MONDAY = "CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE)"

WEEKLY_TOTALS_SQL = f"""{_WITH}
SELECT store_id, kind AS ledger, {_SUNDAY} AS week_start,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total
FROM dated GROUP BY ALL"""

WEEKLY_PURCHASES_BY_CATEGORY_SQL = f"""{_WITH}
SELECT store_id, year, month, CAST(week(d) AS INTEGER) AS iso_week, category,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM dated WHERE kind = 'purchase' AND category IS NOT NULL GROUP BY ALL"""

CATEGORY_SHARE_OF_WEEK_SQL = f"""WITH w AS ({WEEKLY_PURCHASES_BY_CATEGORY_SQL}),
t AS (SELECT store_id, year, month, iso_week, SUM(amount) AS s FROM w GROUP BY ALL)
SELECT w.*, CAST(amount AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) * 100 AS pct
FROM w JOIN t USING (store_id, year, month, iso_week)"""

CATEGORY_SHARE_OF_TOTAL_SQL = f"""{_WITH},
p AS (SELECT store_id, {_SUNDAY} AS week_start, category, amount FROM dated WHERE kind = 'purchase'),
t AS (SELECT store_id, week_start, SUM(amount) AS s FROM p GROUP BY ALL),
g AS (SELECT store_id, week_start, category,
             CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
      FROM p WHERE category IS NOT NULL GROUP BY ALL)
SELECT g.store_id, g.week_start, category, amount,
       COALESCE(CAST(amount AS DOUBLE) / NULLIF(CAST(COALESCE(s, 0) AS DOUBLE), 0) * 100, 0.0) AS pct
FROM g JOIN t USING (store_id, week_start)"""

WEEKLY_PURCHASES_BY_ITEM_SQL = f"""{_WITH}
SELECT store_id, {_SUNDAY} AS week_start, {_trim('item')} AS item,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM dated WHERE kind = 'purchase' AND item IS NOT NULL GROUP BY ALL"""

WEEKLY_ITEM_DETAIL_SQL = f"""{_WITH}
SELECT store_id, year, month, CAST(week(d) AS INTEGER) AS iso_week, item,
       CAST(COALESCE(SUM(quantity), 0) AS DECIMAL(28,3)) AS quantity,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM dated WHERE kind = 'purchase' AND item IS NOT NULL GROUP BY ALL"""

MONTHLY_CATEGORY_SHARE_SQL = f"""WITH m AS ({MONTHLY_PURCHASES_BY_CATEGORY_SQL}),
t AS (SELECT store_id, year, month, SUM(amount) AS s FROM m GROUP BY ALL)
SELECT m.*, CAST(amount AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) * 100 AS pct
FROM m JOIN t USING (store_id, year, month)"""

MONTHLY_LEDGER_MIX_SQL = f"""{_WITH},
g AS (
  SELECT store_id, year, month, kind AS ledger, category,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
  FROM dated d WHERE kind IN ('cost', 'receipt') AND category IS NOT NULL
    AND EXISTS (SELECT 1 FROM dated p WHERE p.kind = 'purchase' AND p.store_id = d.store_id
                AND p.year = d.year AND p.month = d.month)
  GROUP BY ALL
),
t AS (SELECT store_id, year, month, ledger, SUM(amount) AS s FROM g GROUP BY ALL)
SELECT g.*, CAST(amount AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) * 100 AS pct
FROM g JOIN t USING (store_id, year, month, ledger)"""

_IN_RANGE = f"ts >= TIMESTAMP '{RANGE_START}' AND ts <= TIMESTAMP '{RANGE_END}'"

PERIOD_WEEK_PURCHASE_MIX_SQL = f"""{_WITH},
p AS (SELECT store_id, {_MONDAY} AS week_start, category, amount
      FROM dated WHERE kind = 'purchase' AND {_IN_RANGE}),
t AS (SELECT store_id, week_start, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS week_total,
             SUM(amount) FILTER (WHERE category IS NOT NULL) AS named
      FROM p GROUP BY ALL),
g AS (SELECT store_id, week_start, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
      FROM p WHERE category IS NOT NULL GROUP BY ALL)
SELECT g.store_id, g.week_start, category, amount, week_total,
       CAST(amount AS DOUBLE) / NULLIF(CAST(named AS DOUBLE), 0) * 100 AS pct
FROM g JOIN t USING (store_id, week_start)"""

PERIOD_WEEK_BREAKDOWN_SQL = f"""{_WITH},
weeks AS (SELECT DISTINCT store_id, {_MONDAY} AS week_start FROM dated
          WHERE kind = 'purchase' AND {_IN_RANGE}),
cr AS (SELECT store_id, {_MONDAY} AS week_start, kind AS ledger, category, amount
       FROM dated WHERE kind IN ('cost', 'receipt') AND category IS NOT NULL)
SELECT store_id, week_start, CAST(week_start + 6 AS DATE) AS week_end, ledger, category,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM cr JOIN weeks USING (store_id, week_start) GROUP BY ALL"""

WEEK_OF_MONTH_INDEX_SQL = f"""{_WITH},
w AS (SELECT DISTINCT store_id, year, month, CAST(week(d) AS INTEGER) AS iso_week
      FROM dated WHERE kind = 'purchase')
SELECT *, CAST(dense_rank() OVER (PARTITION BY store_id, year, month ORDER BY iso_week) AS INTEGER)
       AS week_index FROM w"""

WEEK_OF_PERIOD_INDEX_SQL = f"""{_WITH},
w AS (SELECT DISTINCT store_id, {_MONDAY} AS week_start FROM dated
      WHERE kind = 'purchase' AND {_IN_RANGE})
SELECT store_id, week_start, CAST(week_start + 6 AS DATE) AS week_end,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY week_start) AS INTEGER) AS week_index
FROM w"""

TOP_ITEM_BY_QUANTITY_SQL = f"""{_WITH},
q AS (SELECT store_id, year, month, item, CAST(COALESCE(SUM(quantity), 0) AS DECIMAL(28,3)) AS quantity
      FROM dated WHERE kind = 'purchase' AND item IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, year, month
                                   ORDER BY quantity DESC, item) AS rn FROM q)
SELECT store_id, year, month, item, quantity FROM r WHERE rn = 1"""

TOP_CATEGORY_BY_SPEND_SQL = f"""WITH m AS ({MONTHLY_PURCHASES_BY_CATEGORY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, year, month
                                   ORDER BY amount DESC, category) AS rn FROM m)
SELECT store_id, year, month, category, amount FROM r WHERE rn = 1"""

RANKED_CATEGORY_BREAKDOWN_SQL = f"""WITH m AS ({MONTHLY_PURCHASES_BY_CATEGORY_SQL})
SELECT *, CAST(row_number() OVER (PARTITION BY store_id, year, month
                                  ORDER BY amount DESC, category) AS INTEGER) AS position
FROM m"""

CATEGORY_SHARE_SHIFT_SQL = f"""{_WITH},
m AS (SELECT store_id, year, month, category, COALESCE(SUM(amount), 0) AS amount
      FROM dated WHERE kind = 'purchase' AND category IS NOT NULL GROUP BY ALL),
s AS (SELECT m.*, CAST(amount AS DOUBLE)
             / NULLIF(CAST(SUM(amount) OVER (PARTITION BY store_id, year, month) AS DOUBLE), 0)
             * 100 AS pct FROM m),
months AS (SELECT DISTINCT store_id, year, month FROM dated WHERE kind = 'purchase'),
pm AS (SELECT store_id, year, month,
              lag(year) OVER (PARTITION BY store_id ORDER BY year, month) AS py,
              lag(month) OVER (PARTITION BY store_id ORDER BY year, month) AS pmo
       FROM months)
SELECT s.store_id, s.year, s.month, s.category, s.pct, s.pct - b.pct AS change
FROM s JOIN pm USING (store_id, year, month)
LEFT JOIN s b ON b.store_id = s.store_id AND b.year = pm.py AND b.month = pm.pmo
             AND b.category = s.category"""

DASHBOARD_SERIES_SQL = f"""{_WITH},
ly AS (SELECT store_id, max(year) AS year FROM dated WHERE kind = 'purchase' GROUP BY store_id)
SELECT d.store_id, d.year, d.kind AS ledger, d.month,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total
FROM dated d JOIN ly ON d.store_id = ly.store_id AND d.year = ly.year
WHERE d.kind IN ('purchase', 'cost', 'receipt') GROUP BY ALL"""

NETWORK_MONTHLY_TOTALS_SQL = f"""{_WITH}
SELECT year, month, {_sum('purchase')} AS purchases, {_sum('cost')} AS costs,
       {_sum('receipt')} AS receipts,
       CAST({_sum('receipt')} - {_sum('purchase')} - {_sum('cost')} AS DECIMAL(28,2)) AS balance,
       COUNT(DISTINCT store_id) AS stores
FROM dated WHERE kind IN ('purchase', 'cost', 'receipt') GROUP BY year, month"""

STATE_MONTHLY_BALANCE_SQL = f"""{_WITH}
SELECT l.state, year, month, {_sum('purchase')} AS purchases, {_sum('cost')} AS costs,
       {_sum('receipt')} AS receipts,
       CAST({_sum('receipt')} - {_sum('purchase')} - {_sum('cost')} AS DECIMAL(28,2)) AS balance,
       COUNT(DISTINCT d.store_id) AS stores
FROM dated d JOIN lojas l ON l.store_id = d.store_id
WHERE kind IN ('purchase', 'cost', 'receipt') GROUP BY l.state, year, month"""

STORE_YEAR_RANKING_SQL = f"""WITH ac AS ({ANNUAL_CLOSING_SQL})
SELECT year, store_id, balance,
       CAST(row_number() OVER (PARTITION BY year ORDER BY balance DESC, store_id) AS INTEGER) AS position,
       COUNT(*) OVER (PARTITION BY year) AS stores
FROM ac"""

MISSING_PURCHASE_MONTHS_SQL = f"""{_WITH},
m AS (SELECT DISTINCT store_id, year * 12 + month - 1 AS mi FROM dated WHERE kind = 'purchase'),
b AS (SELECT store_id, min(mi) AS lo, max(mi) AS hi FROM m GROUP BY store_id),
c AS (SELECT store_id, unnest(range(lo + 1, hi)) AS mi FROM b)
SELECT store_id, CAST(mi // 12 AS INTEGER) AS year, CAST(mi % 12 + 1 AS INTEGER) AS month
FROM c WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.store_id = c.store_id AND m.mi = c.mi)"""

RESTATED_MONTHS_SQL = f"""WITH t AS ({MONTHLY_BALANCE_AS_OF_SQL}), n AS ({MONTHLY_BALANCE_SQL})
SELECT COALESCE(t.store_id, n.store_id) AS store_id, COALESCE(t.year, n.year) AS year,
       COALESCE(t.month, n.month) AS month, t.balance AS balance_then, n.balance AS balance_now
FROM t FULL OUTER JOIN n ON t.store_id = n.store_id AND t.year = n.year AND t.month = n.month
WHERE t.balance IS DISTINCT FROM n.balance"""


_NOTES = f"""(SELECT store_id, source_file, row_num, CAST(data AS DATE) AS d, item, {_amount('valor')} AS amount
  FROM {_current('cadernos')})"""
_BOUGHT = f"""(SELECT store_id, source_file, row_num, CAST(data AS DATE) AS d, itens AS item, {_amount('total')} AS amount
  FROM {_current('compras')})"""

ITEM_NAME_CLUSTERS_SQL = f"""WITH RECURSIVE n AS (
  SELECT store_id, name, COUNT(*) AS entries
  FROM (SELECT store_id, strip_accents(lower({_trim('item')})) AS name
        FROM (SELECT store_id, item FROM {_BOUGHT} UNION ALL SELECT store_id, item FROM {_NOTES}))
  WHERE name <> '' GROUP BY store_id, name
),
near AS (
  SELECT a.store_id, a.name, b.name AS target FROM n a JOIN n b
  ON a.store_id = b.store_id AND b.entries >= 5 * a.entries AND length(a.name) >= 5 AND length(b.name) >= 5
     AND abs(length(a.name) - length(b.name)) <= 1 AND damerau_levenshtein(a.name, b.name) = 1
  QUALIFY row_number() OVER (PARTITION BY a.store_id, a.name ORDER BY b.entries DESC, b.name) = 1
),
chain AS (
  SELECT store_id, name, entries, name AS item FROM n
  UNION ALL SELECT c.store_id, c.name, c.entries, near.target FROM chain c JOIN near
  ON near.store_id = c.store_id AND near.name = c.item
)
SELECT store_id, name, entries, item FROM chain c
WHERE NOT EXISTS (SELECT 1 FROM near WHERE near.store_id = c.store_id AND near.name = c.item)"""

COPIED_WORKBOOKS_SQL = f"""WITH c AS (
  SELECT DISTINCT source_file, {{'d': d, 'item': lower({_trim('item')}), 'amount': amount}} AS content
  FROM (SELECT * FROM {_BOUGHT} UNION ALL SELECT * FROM {_NOTES})
),
s AS (SELECT source_file, COUNT(*) AS n FROM c GROUP BY source_file),
p AS (SELECT a.source_file AS file_a, b.source_file AS file_b, COUNT(*) AS shared
      FROM c a JOIN c b ON a.content = b.content AND a.source_file < b.source_file GROUP BY ALL)
SELECT file_a, file_b, shared, shared / (sa.n + sb.n - shared) AS similarity
FROM p JOIN s sa ON sa.source_file = file_a JOIN s sb ON sb.source_file = file_b
WHERE shared / (sa.n + sb.n - shared) >= 0.5"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""WITH b AS (
  SELECT DISTINCT store_id, d - CAST(dayofweek(d) AS INTEGER) AS week, lower({_trim('item')}) AS item
  FROM {_BOUGHT} WHERE d IS NOT NULL AND {_trim('item')} <> ''
),
t AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT store_id, week FROM b)),
i AS (SELECT item, COUNT(*) AS n FROM b GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.store_id = y.store_id AND x.week = y.week AND x.item < y.item GROUP BY ALL)
SELECT item_a, item_b, baskets, ia.n AS baskets_a, ib.n AS baskets_b, CAST(baskets AS DOUBLE) * t.n / (ia.n * ib.n) AS lift
FROM p JOIN i ia ON ia.item = item_a JOIN i ib ON ib.item = item_b, t WHERE baskets >= 0.1 * t.n"""

PRICE_OUTLIERS_SQL = f"""{_WITH}, l AS (
  SELECT source_file, row_num, store_id, ts, lower({_trim('item')}) AS item,
         CAST(amount AS DOUBLE) / CAST(quantity AS DOUBLE) AS unit_price
  FROM entries WHERE kind = 'purchase' AND ts IS NOT NULL AND item IS NOT NULL AND amount > 0 AND quantity > 0
),
u AS (SELECT *, median(unit_price) OVER (PARTITION BY store_id, item) AS usual_price FROM l),
m AS (SELECT *, median(abs(unit_price - usual_price)) OVER (PARTITION BY store_id, item) AS spread FROM u)
SELECT source_file, row_num, store_id, ts, item, unit_price, usual_price, spread FROM m
WHERE abs(unit_price - usual_price) > 5 * spread AND abs(unit_price - usual_price) > 0.1 * usual_price"""

DEFICIT_STREAKS_SQL = f"""WITH b AS ({MONTHLY_BALANCE_SQL}),
r AS (SELECT *, year * 12 + month - row_number() OVER (PARTITION BY store_id ORDER BY year, month) AS run
      FROM b WHERE balance < 0)
SELECT store_id, CAST(min(make_date(year, month, 1)) AS DATE) AS first_month,
       CAST(max(make_date(year, month, 1)) AS DATE) AS last_month,
       CAST(COUNT(*) AS INTEGER) AS months, CAST(SUM(balance) AS DECIMAL(28,2)) AS deficit FROM r GROUP BY store_id, run"""


_KNOWN_AT_CLOSING = " UNION ALL ".join(f"""
  SELECT DISTINCT q.n, r.store_id, r.source_file, r.row_num, r.loaded_at, '{t}' AS ledger, r.data,
         {sign}{_amount(c)} AS amount
  FROM {t} r JOIN q ON r.data < q.ends
  WHERE r.loaded_at = (SELECT max(x.loaded_at) FROM {t} x WHERE x.source_file = r.source_file AND x.loaded_at < q.closes)"""
  for t, c, sign in (("compras", "total", "-"), ("custos", "valor", "-"), ("recebimentos", "valor", "")))

QUARTER_CLOSE_SQL = f"""WITH q AS (
  SELECT CAST(year(s) * 4 + quarter(s) - 1 AS INTEGER) AS n, s AS starts, s + INTERVAL 3 MONTH AS ends,
         s + INTERVAL 4 MONTH AS closes
  FROM range(TIMESTAMP '2021-10-01', TIMESTAMP '2027-01-01', INTERVAL 3 MONTH) r(s)
),
k AS ({_KNOWN_AT_CLOSING}),
s AS (SELECT store_id FROM compras UNION SELECT store_id FROM custos UNION SELECT store_id FROM recebimentos),
t AS (SELECT s.store_id, q.n, COALESCE(SUM(amount), 0) AS total, COALESCE(SUM(amount) FILTER (WHERE data >= q.starts), 0) AS own
      FROM s CROSS JOIN q LEFT JOIN k ON k.store_id = s.store_id AND k.n = q.n GROUP BY s.store_id, q.n),
b AS (SELECT *, total - lag(total) OVER (PARTITION BY store_id ORDER BY n) AS booked FROM t)
SELECT store_id, CAST(n // 4 AS INTEGER) AS year, CAST(n % 4 + 1 AS INTEGER) AS quarter, CAST(own AS DECIMAL(28,2)) AS own_balance,
       CAST(booked - own AS DECIMAL(28,2)) AS adjustments, CAST(booked AS DECIMAL(28,2)) AS booked_balance
FROM b WHERE n >= 2022 * 4"""


WEEK_STATEMENT_SQL = f"""{_WITH}, l AS (
  SELECT store_id, kind, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount FROM dated
  WHERE kind <> 'sale' AND category IS NOT NULL AND d BETWEEN DATE '2024-05-12' AND DATE '2024-05-18' GROUP BY ALL
)
SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY kind, category) AS INTEGER) AS position,
       kind AS ledger, category, amount, 'R$ ' || format('{{:,.2f}}', amount) AS text FROM l"""


def all_reference_sql() -> dict[str, str]:
    """Every reference query of this module, by job name."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out


MONTHLY_COMMENTARY_SQL = f"""WITH g AS ({BALANCE_GROWTH_SQL}),
f AS (SELECT *,
  'R$ ' || translate(format('{{:,.2f}}', balance), ',.', '.,') AS bb,
  'R$ ' || translate(format('{{:,.2f}}', delta), ',.', '.,') AS bd,
  ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto',
   'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month] AS mn
  FROM g)
SELECT store_id, year, month, balance, mn AS month_name,
       CASE WHEN balance >= 0 THEN 'positivo' ELSE 'negativo' END AS status,
       mn || ': Saldo ' || CASE WHEN balance >= 0 THEN 'positivo' ELSE 'negativo' END
          || ' de ' || bb || '.' AS comment,
       CASE WHEN delta IS NULL THEN NULL
            ELSE 'Crescimento mensal: ' || bd || ' (' || printf('%.1f', growth_pct) || '%)' END
          AS growth_text
FROM f"""

_CASH = f"""WITH cur AS {_current('caixa')},
c AS (
  SELECT store_id, CASE sheet WHEN 'Gastos' THEN 'expense' WHEN 'Vendas' THEN 'sale' END AS kind,
         source_file, sheet, row_num, loaded_at, {_trim('data')} AS dt, {_amount('valor')} AS amount
  FROM cur
),
p AS (
  SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
                 THEN COALESCE(try_strptime(dt, '%Y-%m-%d %H:%M:%S'), try_strptime(dt, '%Y-%m-%d')) END AS ts
  FROM c
),
cash AS (SELECT * FROM p WHERE dt IS NULL OR dt = '' OR ts IS NOT NULL),
cd AS (SELECT *, CAST(ts AS DATE) AS d FROM cash WHERE ts IS NOT NULL)"""

LOAD_CASH_BOOK_ENTRIES_SQL = f"""{_CASH}
SELECT store_id, kind, source_file, sheet, row_num, loaded_at, ts, amount FROM cash"""


def _cash_grain(period: str) -> str:
    return f"""SELECT store_id, {period} AS period_start,
       CAST(COALESCE(SUM(amount) FILTER (WHERE kind = 'sale'), 0) AS DECIMAL(28,2)) AS sales,
       CAST(COALESCE(SUM(amount) FILTER (WHERE kind = 'expense'), 0) AS DECIMAL(28,2)) AS expenses
FROM cd GROUP BY ALL"""


_CASH_WEEK = "CAST(d - CAST(isodow(d) % 7 AS INTEGER) AS DATE)"
_CASH_MONTH = "CAST(date_trunc('month', d) AS DATE)"

WEEKLY_SALES_VS_EXPENSES_SQL = f"""{_CASH}, w AS ({_cash_grain(_CASH_WEEK)})
SELECT store_id, period_start AS week_start, sales, expenses,
       CAST(sales - expenses AS DECIMAL(28,2)) AS profit FROM w"""

MONTHLY_SALES_VS_EXPENSES_SQL = f"""{_CASH}, m AS ({_cash_grain(_CASH_MONTH)})
SELECT store_id, period_start AS month_start, strftime(period_start, '%Y-%m') AS label,
       sales, expenses, CAST(sales - expenses AS DECIMAL(28,2)) AS profit FROM m"""

SALES_EXPENSES_REPORT_SQL = f"""{_CASH}, w AS ({_cash_grain(_CASH_WEEK)}),
m AS ({_cash_grain(_CASH_MONTH)})
SELECT store_id, 'week' AS grain, period_start, strftime(period_start, '%Y-%m-%d') AS label,
       sales, expenses, CAST(sales - expenses AS DECIMAL(28,2)) AS profit FROM w
UNION ALL
SELECT store_id, 'month', period_start, strftime(period_start, '%Y-%m'),
       sales, expenses, CAST(sales - expenses AS DECIMAL(28,2)) FROM m"""

LOAD_LEDGER_ENTRIES_SQL = f"""{_WITH}
SELECT store_id, kind, source_file, row_num, loaded_at, ts, category, item, quantity, amount
FROM entries"""

LATE_ENTRIES_BY_MONTH_SQL = f"""{_WITH},
l AS (SELECT *, CAST(CAST(loaded_at AS DATE) - last_day(d) AS INTEGER) AS lag FROM dated)
SELECT store_id, kind AS ledger, year, month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lag > 31) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY ALL"""


def _quality_sql() -> str:
    parts = []
    for table, kind, amount in (("compras", "purchase", "total"), ("custos", "cost", "valor"),
                                ("recebimentos", "receipt", "valor"), ("vendas", "sale", "total")):
        t = _trim(amount)
        parts.append(f"""SELECT store_id, '{kind}' AS ledger, n_raw AS raw_rows, n_raw - n_distinct AS copies,
  superseded, undated, blank_amount, bad_amount
FROM (
  SELECT store_id,
    (SELECT COUNT(*) FROM {table} x WHERE x.store_id = s.store_id) AS n_raw,
    COUNT(*) AS n_distinct,
    COUNT(*) FILTER (WHERE NOT is_cur) AS superseded,
    COUNT(*) FILTER (WHERE is_cur AND data IS NULL) AS undated,
    COUNT(*) FILTER (WHERE is_cur AND (a IS NULL OR a = '')) AS blank_amount,
    COUNT(*) FILTER (WHERE is_cur AND a <> '' AND NOT regexp_full_match(a, '-?[0-9]+([.][0-9]+)?')) AS bad_amount
  FROM (
    SELECT d.*, {t} AS a,
           d.loaded_at = (SELECT max(y.loaded_at) FROM {table} y WHERE y.source_file = d.source_file) AS is_cur
    FROM (SELECT DISTINCT * FROM {table}) d
  ) s GROUP BY store_id
)""")
    return "\nUNION ALL\n".join(parts)


LEDGER_QUALITY_COUNTS_SQL = _quality_sql()


def _reload_sql() -> str:
    parts = []
    for table, kind in (("compras", "purchase"), ("custos", "cost"),
                        ("recebimentos", "receipt"), ("vendas", "sale")):
        cols = {"compras": ["store_id", "data", "tipo", "itens", "quantidade", "total"],
                "custos": ["store_id", "data", "tipo", "valor"],
                "recebimentos": ["store_id", "data", "fonte", "valor"],
                "vendas": ["store_id", "data", "total"]}[table]
        differs = " OR ".join(f"n.{c} IS DISTINCT FROM p.{c}" for c in cols)
        parts.append(f"""SELECT * FROM (
WITH d AS (SELECT DISTINCT * FROM {table}),
l AS (SELECT source_file, loaded_at,
             row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC) AS rk
      FROM (SELECT DISTINCT source_file, loaded_at FROM {table})),
f AS (SELECT source_file, max(loaded_at) FILTER (WHERE rk = 1) AS new_load,
             max(loaded_at) FILTER (WHERE rk = 2) AS previous_load
      FROM l GROUP BY source_file HAVING COUNT(*) >= 2),
n AS (SELECT d.* FROM d JOIN f ON d.source_file = f.source_file AND d.loaded_at = f.new_load),
p AS (SELECT d.* FROM d JOIN f ON d.source_file = f.source_file AND d.loaded_at = f.previous_load),
j AS (SELECT COALESCE(n.source_file, p.source_file) AS source_file,
             COALESCE(n.store_id, p.store_id) AS store_id,
             n.row_num IS NOT NULL AS in_new, p.row_num IS NOT NULL AS in_prev,
             CASE WHEN n.row_num IS NOT NULL AND p.row_num IS NOT NULL AND ({differs}) THEN 1 ELSE 0 END AS ch
      FROM n FULL OUTER JOIN p ON n.source_file = p.source_file AND n.row_num = p.row_num)
SELECT '{kind}' AS ledger, j.source_file, max(store_id) AS store_id,
       any_value(f.previous_load) AS previous_load, any_value(f.new_load) AS new_load,
       COUNT(*) FILTER (WHERE in_new AND NOT in_prev) AS added,
       COUNT(*) FILTER (WHERE in_prev AND NOT in_new) AS removed,
       SUM(ch) AS changed
FROM j JOIN f USING (source_file) GROUP BY j.source_file)""")
    return "\nUNION ALL\n".join(parts)


RELOAD_DIFF_SQL = _reload_sql()

ITEM_SPELLING_VARIANTS_SQL = f"""{_WITH}
SELECT store_id, lower({_trim('item')}) AS norm, list_sort(list_distinct(list(item))) AS spellings,
       COUNT(*) AS rows
FROM entries WHERE kind = 'purchase' AND item IS NOT NULL
GROUP BY ALL HAVING COUNT(DISTINCT item) >= 2"""

WEEKLY_SPEND_REPORT_SQL = f"""{_WITH},
p AS (SELECT store_id, {_SUNDAY} AS week_start, category, item, amount
      FROM dated WHERE kind = 'purchase'),
t AS (SELECT store_id, week_start, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
      FROM p GROUP BY ALL),
c AS (SELECT store_id, week_start, category AS label,
             CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
      FROM p WHERE category IS NOT NULL GROUP BY ALL),
i AS (SELECT store_id, week_start, {_trim('item')} AS label,
             CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
      FROM p WHERE item IS NOT NULL GROUP BY ALL)
SELECT store_id, week_start, 'total' AS section, 1 AS position, NULL AS label, amount,
       CAST(NULL AS DOUBLE) AS pct FROM t
UNION ALL
SELECT c.store_id, c.week_start, 'category',
       CAST(row_number() OVER (PARTITION BY c.store_id, c.week_start
                               ORDER BY c.amount DESC, c.label) AS INTEGER),
       c.label, c.amount,
       COALESCE(CAST(c.amount AS DOUBLE) / NULLIF(CAST(t.amount AS DOUBLE), 0) * 100, 0.0)
FROM c JOIN t USING (store_id, week_start)
UNION ALL
SELECT store_id, week_start, 'item',
       CAST(row_number() OVER (PARTITION BY store_id, week_start ORDER BY amount DESC, label)
            AS INTEGER), label, amount, NULL
FROM i"""

SPEND_SUMMARY_REPORT_SQL = f"""{_WITH},
p AS (SELECT store_id, category, item, amount FROM entries WHERE kind = 'purchase'),
t AS (SELECT store_id, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
      FROM p GROUP BY ALL),
c AS (SELECT store_id, category AS label, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
      FROM p WHERE category IS NOT NULL GROUP BY ALL),
i AS (SELECT store_id, {_trim('item')} AS label,
             CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
      FROM p WHERE item IS NOT NULL GROUP BY ALL)
SELECT store_id, 'total' AS section, 1 AS position, NULL AS label, amount,
       CAST(NULL AS DOUBLE) AS pct FROM t
UNION ALL
SELECT c.store_id, 'category',
       CAST(row_number() OVER (PARTITION BY c.store_id ORDER BY c.amount DESC, c.label) AS INTEGER),
       c.label, c.amount, CAST(c.amount AS DOUBLE) / NULLIF(CAST(t.amount AS DOUBLE), 0) * 100
FROM c JOIN t USING (store_id)
UNION ALL
SELECT store_id, 'item',
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY amount DESC, label) AS INTEGER),
       label, amount, NULL
FROM i"""

VALIDATE_WORKBOOKS_SQL = f"""WITH s AS (
  SELECT DISTINCT source_file, loaded_at, store_id, sheet_index, sheet_name, header FROM planilhas
),
loads AS (SELECT DISTINCT source_file, loaded_at, store_id FROM s),
chosen AS (
  SELECT source_file, loaded_at, store_id, 'purchase' AS ledger, header FROM s
  WHERE sheet_name = 'compras da semana'
     OR (sheet_index = 0 AND NOT EXISTS (
           SELECT 1 FROM s x WHERE x.source_file = s.source_file AND x.loaded_at = s.loaded_at
           AND x.sheet_name = 'compras da semana'))
  UNION ALL SELECT source_file, loaded_at, store_id, 'cost', header FROM s WHERE sheet_name = 'CUSTOS '
  UNION ALL SELECT source_file, loaded_at, store_id, 'receipt', header FROM s WHERE sheet_name = 'Recebimentos'
  UNION ALL SELECT source_file, loaded_at, store_id, 'sale', header FROM s WHERE sheet_name = 'VENDAS '
),
req(ledger, col) AS (VALUES ('purchase', 'Data'), ('purchase', 'tipo'), ('purchase', 'Itens'),
  ('purchase', 'QUANTIDADE'), ('purchase', 'TOTAL'), ('cost', 'DATA'), ('cost', 'TIPO'),
  ('cost', 'VALOR'), ('receipt', 'Data'), ('receipt', 'Fonte'), ('receipt', 'VALOR'),
  ('sale', 'Data'), ('sale', 'TOTAL')),
need(ledger) AS (VALUES ('cost'), ('receipt'))
SELECT l.source_file, l.loaded_at, l.store_id, n.ledger, 'missing_sheet' AS problem,
       CAST(NULL AS VARCHAR) AS "column"
FROM loads l CROSS JOIN need n
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.source_file = l.source_file
                  AND c.loaded_at = l.loaded_at AND c.ledger = n.ledger)
UNION ALL
SELECT c.source_file, c.loaded_at, c.store_id, c.ledger, 'missing_column', r.col
FROM chosen c JOIN req r ON r.ledger = c.ledger
WHERE NOT list_contains(list_transform(c.header, lambda h: {_trim('h')}), r.col)"""

LEDGER_AMOUNT_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, store_id, source_file, row_num, loaded_at, data AS ts,
       {col} AS amount_text FROM {_current(table)}
WHERE {_trim(col)} <> '' AND NOT regexp_full_match({_trim(col)}, '-?[0-9]+([.][0-9]+)?')"""
    for table, kind, col in (("compras", "purchase", "total"), ("custos", "cost", "valor"),
                             ("recebimentos", "receipt", "valor"), ("vendas", "sale", "total")))

CASH_DATE_QUARANTINE_SQL = f"""{_CASH}
SELECT p.store_id, p.source_file, p.sheet, p.row_num, p.loaded_at, r.data, r.valor
FROM p JOIN caixa r ON r.source_file = p.source_file AND r.loaded_at = p.loaded_at
  AND r.sheet = p.sheet AND r.row_num = p.row_num
WHERE p.dt <> '' AND p.ts IS NULL
GROUP BY ALL"""

# --- prices, reconciliation, dates ------------------------------------------

_PRICED = """priced AS (
  SELECT * FROM dated WHERE kind = 'purchase' AND item IS NOT NULL AND amount > 0 AND quantity > 0
)"""

ITEM_PRICE_CHANGES_SQL = f"""{_WITH}, {_PRICED},
m AS (
  SELECT store_id, {_trim('item')} AS item, year, month, CAST(SUM(quantity) AS DECIMAL(28,3)) AS quantity,
         CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
  FROM priced GROUP BY ALL
),
u AS (SELECT *, CAST(amount AS DOUBLE) / CAST(quantity AS DOUBLE) AS unit_price FROM m)
SELECT u.*, u.unit_price / (SELECT arg_max(p.unit_price, p.year * 12 + p.month) FROM u p
                            WHERE p.store_id = u.store_id AND p.item = u.item
                              AND p.year * 12 + p.month < u.year * 12 + u.month) AS price_ratio
FROM u"""

STORE_PRICES_VS_NETWORK_SQL = f"""{_WITH}, {_PRICED},
named AS (SELECT lower({_trim('item')}) AS item, year, store_id, quantity, amount FROM priced),
s AS (SELECT item, year, store_id, SUM(quantity) AS quantity, SUM(amount) AS amount FROM named GROUP BY ALL),
n AS (SELECT item, year, COUNT(DISTINCT store_id) AS stores,
             CAST(SUM(amount) AS DOUBLE) / CAST(SUM(quantity) AS DOUBLE) AS network_price FROM named GROUP BY ALL)
SELECT item, year, store_id, CAST(quantity AS DECIMAL(28,3)) AS quantity, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(amount AS DOUBLE) / CAST(quantity AS DOUBLE) AS unit_price, stores, network_price,
       CAST(amount AS DOUBLE) / CAST(quantity AS DOUBLE) / network_price AS price_ratio
FROM s JOIN n USING (item, year)"""

SUSPECT_ENTRY_DATES_SQL = f"""{_WITH}
SELECT kind AS ledger, source_file, row_num, e.store_id, ts,
       CASE WHEN ts > loaded_at THEN 'after_load' ELSE 'before_opening' END AS reason
FROM dated e LEFT JOIN lojas l ON l.store_id = e.store_id
WHERE ts > loaded_at OR year(ts) < year(opened_on)"""

STORE_MONTH_CONTRIBUTIONS_SQL = f"""{_WITH}
SELECT kind AS ledger, source_file, store_id, year, month, max(loaded_at) AS loaded_at, COUNT(*) AS rows,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM dated GROUP BY ALL"""

CASH_BOOK_RECONCILIATION_SQL = f"""{_CASH}, {_entries()},
b AS (
  SELECT store_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         COALESCE(SUM(amount) FILTER (WHERE kind = 'sale'), 0) AS bs,
         COALESCE(SUM(amount) FILTER (WHERE kind = 'expense'), 0) AS be
  FROM cd GROUP BY ALL
),
l AS (
  SELECT store_id, year, month, COALESCE(SUM(amount) FILTER (WHERE kind = 'sale'), 0) AS ls,
         COALESCE(SUM(amount) FILTER (WHERE kind <> 'sale'), 0) AS le
  FROM dated WHERE kind <> 'receipt' AND store_id IN (SELECT store_id FROM b) GROUP BY ALL
)
SELECT store_id, year, month, CAST(bs AS DECIMAL(28,2)) AS book_sales, CAST(be AS DECIMAL(28,2)) AS book_expenses,
       CAST(ls AS DECIMAL(28,2)) AS ledger_sales, CAST(le AS DECIMAL(28,2)) AS ledger_expenses,
       CAST((bs - be) - (ls - le) AS DECIMAL(28,2)) AS profit_gap
FROM b FULL JOIN l USING (store_id, year, month)"""

CASH_BOOK_RELOAD_DIFF_SQL = """WITH u AS (SELECT * FROM caixa UNION SELECT * FROM caixa_anteriores),
r AS (SELECT *, dense_rank() OVER (PARTITION BY source_file ORDER BY loaded_at DESC) AS age FROM u),
n AS (SELECT * FROM r WHERE age = 1),
p AS (SELECT * FROM r WHERE age = 2),
t AS (SELECT n.source_file, n.loaded_at AS new_load, p.loaded_at AS previous_load
      FROM (SELECT DISTINCT source_file, loaded_at FROM n) n JOIN (SELECT DISTINCT source_file, loaded_at FROM p) p
      USING (source_file)),
j AS (
  SELECT source_file, sheet, COALESCE(n.store_id, p.store_id) AS store_id, n.loaded_at IS NOT NULL AS has_new,
         p.loaded_at IS NOT NULL AS has_old, n.data IS DISTINCT FROM p.data OR n.valor IS DISTINCT FROM p.valor AS differs
  FROM n FULL JOIN p USING (source_file, sheet, row_num)
)
SELECT source_file, sheet, max(store_id) AS store_id, previous_load, new_load,
       COUNT(*) FILTER (WHERE has_new AND NOT has_old) AS added,
       COUNT(*) FILTER (WHERE has_old AND NOT has_new) AS removed,
       COUNT(*) FILTER (WHERE has_old AND has_new AND differs) AS changed
FROM j JOIN t USING (source_file) GROUP BY ALL"""

RECOVER_CASH_DATES_SQL = f"""{_CASH}
SELECT cur.source_file, cur.sheet, cur.row_num, cur.store_id, cur.loaded_at, p.kind, cur.data AS date_text,
       CASE WHEN regexp_full_match(p.dt, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(p.dt, '%d/%m/%Y')
            WHEN regexp_full_match(p.dt, '[0-9]{{4}}[.][0-9]{{2}}[.][0-9]{{2}}') THEN try_strptime(p.dt, '%Y.%m.%d')
       END AS ts, p.amount
FROM p JOIN cur USING (source_file, sheet, row_num)
WHERE p.dt <> '' AND p.ts IS NULL"""

ANNUAL_REPORT_LINES_SQL = f"""WITH c AS ({MONTHLY_COMMENTARY_SQL}), g AS ({BALANCE_GROWTH_SQL}),
ac AS ({ANNUAL_CLOSING_SQL}), cc AS ({CLOSING_COMPOSITION_SQL}),
m AS (SELECT g.*, c.comment, c.growth_text FROM g JOIN c USING (store_id, year, month))
SELECT store_id, year, 'month' AS section, month, 1 AS position, 'Total Comprado' AS label, purchases AS amount,
       CAST(NULL AS DOUBLE) AS pct, CAST(NULL AS VARCHAR) AS text FROM m
UNION ALL SELECT store_id, year, 'month', month, 2, 'Total Custos', costs, NULL, NULL FROM m
UNION ALL SELECT store_id, year, 'month', month, 3, 'Total Recebido', receipts, NULL, NULL FROM m
UNION ALL SELECT store_id, year, 'month', month, 4, 'Saldo do Mês', balance, NULL, comment FROM m
UNION ALL SELECT store_id, year, 'month', month, 5, 'Crescimento mensal', delta, growth_pct, growth_text
FROM m WHERE delta IS NOT NULL
UNION ALL SELECT store_id, year, 'closing', NULL, 1, 'Total Comprado', purchases, NULL, NULL FROM ac
UNION ALL SELECT store_id, year, 'closing', NULL, 2, 'Total Custos', costs, NULL, NULL FROM ac
UNION ALL SELECT store_id, year, 'closing', NULL, 3, 'Total Recebido', receipts, NULL, NULL FROM ac
UNION ALL SELECT store_id, year, 'closing', NULL, 4, 'Saldo do Ano', balance, NULL, NULL FROM ac
UNION ALL SELECT store_id, year, 'composition', NULL, list_position(['purchases', 'costs', 'receipts', 'balance'], label),
       CASE label WHEN 'purchases' THEN 'Comprado' WHEN 'costs' THEN 'Custos' WHEN 'receipts' THEN 'Recebido'
                  ELSE 'Saldo' END, value, pct, NULL FROM cc"""

MONTHLY_REPORT_LINES_SQL = f"""{_WITH}, mc AS ({MONTHLY_CLOSING_SQL}), wi AS ({WEEK_OF_MONTH_INDEX_SQL}),
l AS (
  SELECT e.store_id, e.year, e.month,
         CASE kind WHEN 'purchase' THEN 'purchases' WHEN 'cost' THEN 'costs' ELSE 'receipts' END AS section,
         CASE kind WHEN 'purchase' THEN wi.week_index END AS week, category AS label,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
  FROM dated e JOIN mc ON mc.store_id = e.store_id AND mc.year = e.year AND mc.month = e.month
  LEFT JOIN wi ON wi.store_id = e.store_id AND wi.year = e.year AND wi.month = e.month AND wi.iso_week = week(e.d)
  WHERE kind <> 'sale' AND category IS NOT NULL GROUP BY ALL
),
s AS (SELECT *, SUM(amount) OVER (PARTITION BY store_id, year, month, section, week) AS whole FROM l)
SELECT store_id, year, month, section, week,
       CAST(row_number() OVER (PARTITION BY store_id, year, month, section, week
                               ORDER BY CASE WHEN whole < 0 THEN amount ELSE -amount END, label) AS INTEGER) AS position,
       label, amount, CAST(amount AS DOUBLE) / NULLIF(CAST(whole AS DOUBLE), 0) * 100 AS pct FROM s
UNION ALL SELECT store_id, year, month, 'closing', NULL, 1, 'Total Comprado', purchases, NULL FROM mc
UNION ALL SELECT store_id, year, month, 'closing', NULL, 2, 'Total Custos', costs, NULL FROM mc
UNION ALL SELECT store_id, year, month, 'closing', NULL, 3, 'Total Recebido', receipts, NULL FROM mc
UNION ALL SELECT store_id, year, month, 'closing', NULL, 4, 'Saldo do Fechamento', balance, NULL FROM mc"""

CASH_REPORT_RUN_SQL = f"""WITH ac AS ({ANNUAL_CLOSING_SQL}), mc AS ({MONTHLY_CLOSING_SQL})
SELECT store_id, 'annual' AS report, year, CAST(NULL AS INTEGER) AS month, 'relatorio_anual_' || year AS name,
       purchases, costs, receipts, balance FROM ac
UNION ALL
SELECT store_id, 'monthly', year, month, 'relatorio_' || year || '_' || month, purchases, costs, receipts, balance FROM mc"""
