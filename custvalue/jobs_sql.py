"""DuckDB SQL stating what the jobs of ``custvalue.jobs`` return.

Each constant is one query over views named after the tables (``purchase_lines``,
``segment_rules``, ``customer_accounts``, ``market_assumptions``, ``purchase_feed``).  The
statements are written independently of the Spark code, for tests that compare the two:
segment rules, for example, are evaluated by joining features to the rule table instead of
compiling them.  Money follows the same conventions: exact decimal sums, half-up rounding on
the shortest decimal form of a double.
"""

from __future__ import annotations


def _half_up(x: str, places: int = 2) -> str:
    """Round a DOUBLE half up on its shortest decimal form, as a DOUBLE."""
    return f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


def _ratio_cents(num: str, den: str, scale: int = 0) -> str:
    """``num / den`` rounded half up (away from zero) to cents, exactly: ``num`` is a
    decimal with ``scale`` places, ``den`` a positive integer; integer arithmetic only."""
    units = f"CAST(({num}) * {10 ** scale} AS HUGEINT) * 100"
    d = f"CAST(({den}) AS HUGEINT) * {10 ** scale}"
    return (f"CAST(sign({units}) * ((2 * abs({units}) + {d}) // (2 * {d})) AS DOUBLE) / 100.0")


_AS_OF = "DATE '2023-03-25'"
_VALID = "InvoiceDate IS NOT NULL AND Quantity > 0 AND UnitPrice > 0"
_EXACT = "CAST(Quantity AS DECIMAL(18,0)) * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(18,6))"
_REV = f"CAST({_EXACT} AS DECIMAL(38,4))"

def _profile_cte(p: str = "", where: str = "TRUE") -> str:
    """Profiles of every group (anonymous included) over the valid lines matching ``where``;
    CTE names carry the prefix ``p``."""
    return f"""
{p}v AS (SELECT CustomerID, InvoiceDate, Quantity, UnitPrice, {_REV} AS rev
      FROM purchase_lines WHERE {_VALID} AND ({where})),
{p}agg AS (SELECT CustomerID AS customer_id, count(DISTINCT InvoiceDate) AS frequency,
               sum(rev) AS s, count(*) AS n, sum(Quantity) AS items,
               min(InvoiceDate) AS dt_first_Invoice, max(InvoiceDate) AS dt_last_Invoice
        FROM {p}v GROUP BY CustomerID),
{p}prof AS (SELECT customer_id, CAST(frequency AS BIGINT) AS frequency,
                CAST(date_diff('day', CAST(dt_last_Invoice AS DATE), {_AS_OF}) AS INTEGER)
                    AS recency_now,
                CAST(round(s, 2) AS DOUBLE) AS monetary_value,
                {_ratio_cents("s", "n", 4)} AS avg_revenue,
                dt_first_Invoice, dt_last_Invoice
         FROM {p}agg)"""


_CLV = "(({m}) / ({f})) * (1.0 - (CAST(({r}) AS DOUBLE) + 1.0) / 365.0) / (1.0 + ({d}))"


def _valued_cte(p: str = "", where: str = "TRUE") -> str:
    """Valued customers (``{p}valued_out``) with the anchor taken over every group."""
    clv = _half_up(_CLV.format(m="monetary_value", f="frequency", r="recency_dt",
                               d="CAST(0.1 AS DOUBLE)"))
    return _profile_cte(p, where) + f""",
{p}anchor AS (SELECT max(dt_last_Invoice) AS dt_current_date FROM {p}prof),
{p}withr AS (SELECT {p}prof.*, CAST(date_diff('day', CAST(dt_last_Invoice AS DATE),
                                        CAST(dt_current_date AS DATE)) AS FLOAT) AS recency_dt
          FROM {p}prof, {p}anchor),
{p}valued AS (SELECT *, {clv} AS CLV_SQL
           FROM {p}withr
           WHERE customer_id IS NOT NULL AND frequency > 0 AND monetary_value > 0),
{p}valued_out AS (SELECT customer_id, frequency, recency_now, monetary_value, avg_revenue,
                      dt_first_Invoice, dt_last_Invoice, recency_dt, CLV_SQL,
                      CAST(CLV_SQL AS FLOAT) AS CLV_UDF
               FROM {p}valued)"""


def _features_cte(p: str = "") -> str:
    """Rule evaluation by joining unpivoted features to the rule table; ``{p}scored`` holds
    the preset model's label."""
    return f"""
{p}feats AS (SELECT customer_id,
                 CAST(frequency AS DOUBLE) AS frequency, CAST(recency_dt AS DOUBLE) AS recency_dt,
                 CAST(CLV_SQL AS DOUBLE) AS clv_sql, CAST(avg_revenue AS DOUBLE) AS avg_revenue,
                 CAST(year(dt_first_Invoice) AS DOUBLE) AS first_year,
                 CAST(month(dt_first_Invoice) AS DOUBLE) AS first_month,
                 CAST(dayofmonth(dt_first_Invoice) AS DOUBLE) AS first_day,
                 CAST(dayofyear(dt_first_Invoice) AS DOUBLE) AS first_doy,
                 CAST(month(dt_last_Invoice) AS DOUBLE) AS last_month,
                 CAST(dayofyear(dt_last_Invoice) AS DOUBLE) AS last_doy
          FROM {p}valued_out),
{p}long AS (SELECT customer_id, feature, value FROM {p}feats
         UNPIVOT INCLUDE NULLS (value FOR feature IN (frequency, recency_dt, clv_sql, avg_revenue,
             first_year, first_month, first_day, first_doy, last_month, last_doy))),
{p}rules AS (SELECT * FROM segment_rules),
{p}rule_list AS (SELECT model_id, rule_order, min(segment) AS segment FROM {p}rules
              GROUP BY model_id, rule_order),
{p}cond AS (SELECT l.customer_id, r.model_id, r.rule_order, r.feature,
                bool_or(l.value IS NOT NULL
                        AND (r.lower_bound IS NULL OR CASE WHEN coalesce(r.lower_closed, false)
                             THEN l.value >= r.lower_bound ELSE l.value > r.lower_bound END)
                        AND (r.upper_bound IS NULL OR CASE WHEN coalesce(r.upper_closed, false)
                             THEN l.value <= r.upper_bound ELSE l.value < r.upper_bound END))
                OR (bool_or(l.value IS NULL) AND bool_or(r.accepts_null)) AS holds
         FROM {p}long l JOIN {p}rules r ON l.feature = r.feature
         GROUP BY l.customer_id, r.model_id, r.rule_order, r.feature),
{p}rule_holds AS (SELECT c.customer_id, rl.model_id, rl.rule_order, rl.segment,
                      coalesce(bool_and(cd.holds), true) AS holds
               FROM (SELECT customer_id FROM {p}valued_out) c CROSS JOIN {p}rule_list rl
               LEFT JOIN {p}cond cd ON cd.customer_id = c.customer_id
                   AND cd.model_id = rl.model_id AND cd.rule_order = rl.rule_order
               GROUP BY c.customer_id, rl.model_id, rl.rule_order, rl.segment),
{p}labels AS (SELECT customer_id, model_id, CAST(arg_min(segment, rule_order) AS INTEGER) AS segment,
                  min(rule_order) AS first_order
           FROM {p}rule_holds WHERE holds GROUP BY customer_id, model_id),
{p}scored AS (SELECT {p}valued_out.*, CAST(lb.segment AS INTEGER) AS kc_monetary_value
           FROM {p}valued_out LEFT JOIN {p}labels lb
             ON lb.customer_id = {p}valued_out.customer_id AND lb.model_id = 'preset_2011')"""


def scored_cte(p: str = "", where: str = "TRUE") -> str:
    """CTEs ending in ``{p}scored``: valued and segmented customers over the lines matching
    ``where``, every CTE name prefixed with ``p``."""
    return _valued_cte(p, where) + "," + _features_cte(p)


_PROFILE_CTE = _profile_cte()
_VALUED_CTE = _valued_cte()
_SCORED_CTE = scored_cte()

VALID_PURCHASE_LINES_SQL = f"SELECT * FROM purchase_lines WHERE {_VALID}"

SCAN_PURCHASE_LINES_SQL = (
    "SELECT CustomerID, InvoiceDate, Quantity, UnitPrice FROM purchase_lines"
)

LINE_REVENUE_SQL = f"""
SELECT CustomerID, InvoiceDate, Quantity, UnitPrice, CAST({_REV} AS DOUBLE) AS revenue
FROM purchase_lines WHERE {_VALID}"""

INVALID_LINE_BREAKDOWN_SQL = f"""
SELECT reason, count(*) AS lines, count(DISTINCT CustomerID) AS customers,
       CAST(round(coalesce(sum({_EXACT}), 0), 2) AS DOUBLE) AS revenue
FROM (SELECT CASE WHEN InvoiceDate IS NULL THEN 'missing_date'
                  WHEN Quantity IS NULL OR Quantity <= 0 THEN 'bad_quantity'
                  WHEN UnitPrice IS NULL OR UnitPrice <= 0 THEN 'bad_price'
                  ELSE 'valid' END AS reason, *
      FROM purchase_lines)
GROUP BY reason"""

TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, 9 AS column_count FROM purchase_lines"

CUSTOMER_PROFILE_SQL = f"WITH {_PROFILE_CTE} SELECT * FROM prof"

PURCHASE_FREQUENCY_SQL = f"WITH {_PROFILE_CTE} SELECT customer_id, frequency FROM prof"

CUSTOMER_MONETARY_VALUE_SQL = f"WITH {_PROFILE_CTE} SELECT customer_id, monetary_value FROM prof"

CUSTOMER_AVG_REVENUE_SQL = f"WITH {_PROFILE_CTE} SELECT customer_id, avg_revenue FROM prof"

CUSTOMER_PURCHASE_SPAN_SQL = (
    f"WITH {_PROFILE_CTE} SELECT customer_id, dt_first_Invoice, dt_last_Invoice FROM prof"
)

CUSTOMER_ITEM_STATS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT customer_id, {_ratio_cents("items", "n")} AS avg_items,
       CAST(items AS BIGINT) AS total_items
FROM agg"""

RECENCY_NOW_SQL = f"WITH {_PROFILE_CTE} SELECT customer_id, recency_now FROM prof"

ANCHOR_DATE_SQL = f"""
SELECT max(InvoiceDate) AS dt_current_date FROM purchase_lines WHERE {_VALID}"""

DATA_FRESHNESS_SQL = f"""
SELECT max(CAST(InvoiceDate AS DATE)) AS current_date_for_FRMV_CLV, {_AS_OF} AS not_today
FROM purchase_lines"""

RECENCY_AT_ANCHOR_SQL = f"""
WITH {_PROFILE_CTE}, anchor AS (SELECT max(dt_last_Invoice) AS dt_current_date FROM prof)
SELECT customer_id, dt_last_Invoice, dt_current_date,
       CAST(date_diff('day', CAST(dt_last_Invoice AS DATE), CAST(dt_current_date AS DATE))
            AS FLOAT) AS recency_dt
FROM prof, anchor"""

VALID_CUSTOMERS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT * FROM prof WHERE customer_id IS NOT NULL AND frequency > 0 AND monetary_value > 0"""

CUSTOMER_CLV_SQL = f"""
WITH {_VALUED_CTE}
SELECT * FROM valued_out ORDER BY monetary_value DESC, customer_id"""

TOP_SPENDING_CUSTOMERS_SQL = f"""
WITH {_VALUED_CTE}
SELECT CAST(row_number() OVER (ORDER BY monetary_value DESC, customer_id) AS INTEGER) AS spend_rank,
       customer_id, monetary_value, frequency, CLV_SQL
FROM valued_out ORDER BY spend_rank LIMIT 3"""

CLV_DISCOUNT_SWEEP_SQL = f"""
WITH {_VALUED_CTE}
SELECT customer_id, d AS discount,
       {_half_up(_CLV.format(m="monetary_value", f="frequency", r="recency_dt", d="d"))} AS clv
FROM valued_out, (SELECT unnest([0.0, 0.05, 0.1, 0.15, 0.2]::DOUBLE[]) AS d)"""

SIMPLE_CLV_SQL = f"""
WITH {_VALUED_CTE},
s AS (SELECT customer_id, monetary_value / frequency AS purchase_value,
             frequency * 365.0 / (date_diff('day', CAST(dt_first_Invoice AS DATE),
                                            CAST(dt_current_date AS DATE)) + 1) AS purchases_per_year
      FROM valued_out, anchor)
SELECT customer_id, purchase_value, purchases_per_year,
       {_half_up("purchase_value * purchases_per_year * 3.0")} AS simple_clv
FROM s"""

RETENTION_CLV_SQL = f"""
WITH {_VALUED_CTE},
x AS (SELECT v.customer_id, v.monetary_value / v.frequency AS rpp, a.CustomerID AS acct,
             m.country AS mkt, m.expected_lifetime_years AS life,
             coalesce(a.acquisition_cost, m.acquisition_cost) AS cost,
             1.0 + m.discount_rate - m.retention_rate AS den
      FROM valued_out v
      LEFT JOIN customer_accounts a ON a.CustomerID = v.customer_id
      LEFT JOIN market_assumptions m ON m.country = a.Country)
SELECT customer_id, rpp AS revenue_per_purchase,
       CASE WHEN acct IS NOT NULL AND mkt IS NOT NULL AND den <> 0
            THEN {_half_up("(rpp * life - cost) / den")} END AS retention_clv
FROM x"""

CLV_BY_ACQUISITION_CHANNEL_SQL = f"""
WITH {_VALUED_CTE},
x AS (SELECT v.CLV_SQL, a.acquisition_cost,
             coalesce(lower(regexp_replace(a.signup_channel, '^\\s+|\\s+$', '', 'g')), 'unknown')
                 AS channel
      FROM valued_out v LEFT JOIN customer_accounts a ON a.CustomerID = v.customer_id)
SELECT channel, count(*) AS customers,
       CAST(round(sum(CAST(CLV_SQL AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_clv,
       {_ratio_cents("sum(CAST(CLV_SQL AS DECIMAL(18,2)))", "count(*)", 2)} AS avg_clv,
       CASE WHEN count(acquisition_cost) > 0 THEN
         {_ratio_cents("sum(CAST(CAST(acquisition_cost AS VARCHAR) AS DECIMAL(24,6)))",
                       "count(acquisition_cost)", 6)} END AS avg_acquisition_cost
FROM x GROUP BY channel"""

LINES_WITHOUT_ACCOUNT_SQL = f"""
SELECT CustomerID AS customer_id, count(*) AS lines, CAST(round(sum({_REV}), 2) AS DOUBLE) AS revenue
FROM purchase_lines
WHERE {_VALID} AND CustomerID IS NOT NULL
  AND CustomerID NOT IN (SELECT CustomerID FROM customer_accounts WHERE CustomerID IS NOT NULL)
GROUP BY CustomerID"""

CUSTOMERS_WITHOUT_LINES_SQL = f"""
SELECT CustomerID AS customer_id, signup_channel, acquired_at, acquisition_cost, account_status
FROM customer_accounts
WHERE CustomerID NOT IN (SELECT CustomerID FROM purchase_lines
                         WHERE {_VALID} AND CustomerID IS NOT NULL)"""

DUPLICATE_LINE_AUDIT_SQL = f"""
WITH g AS (SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
                  CustomerID, Country, count(*) AS m
           FROM purchase_lines
           GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
                    CustomerID, Country
           HAVING count(*) > 1)
SELECT CustomerID AS customer_id, count(*) AS duplicate_groups, sum(m - 1) AS extra_rows,
       CAST(round(coalesce(sum(CASE WHEN {_VALID} THEN {_EXACT} * (m - 1) END), 0), 2) AS DOUBLE)
           AS extra_revenue
FROM g GROUP BY CustomerID"""

ANONYMOUS_REVENUE_SHARE_SQL = f"""
WITH v AS (SELECT CustomerID, {_REV} AS rev FROM purchase_lines WHERE {_VALID}),
t AS (SELECT coalesce(sum(rev), 0) AS total,
             coalesce(sum(rev) FILTER (WHERE CustomerID IS NULL), 0) AS anon,
             count(*) FILTER (WHERE CustomerID IS NULL) AS anonymous_lines FROM v)
SELECT CAST(round(total, 2) AS DOUBLE) AS total_revenue,
       CAST(round(anon, 2) AS DOUBLE) AS anonymous_revenue,
       CASE WHEN total <> 0 THEN {_half_up("CAST(anon AS DOUBLE) * 100.0 / CAST(total AS DOUBLE)")} END
           AS anonymous_share_pct,
       anonymous_lines
FROM t"""

SEGMENT_RULE_FEATURES_SQL = f"""
WITH {_VALUED_CTE}
SELECT customer_id, frequency, recency_dt, CLV_SQL AS clv_sql, avg_revenue,
       CAST(year(dt_first_Invoice) AS INTEGER) AS first_year,
       CAST(month(dt_first_Invoice) AS INTEGER) AS first_month,
       CAST(dayofmonth(dt_first_Invoice) AS INTEGER) AS first_day,
       CAST(dayofyear(dt_first_Invoice) AS INTEGER) AS first_doy,
       CAST(month(dt_last_Invoice) AS INTEGER) AS last_month,
       CAST(dayofyear(dt_last_Invoice) AS INTEGER) AS last_doy
FROM valued_out"""

ASSIGN_SEGMENTS_SQL = f"WITH {_SCORED_CTE} SELECT * FROM scored"

ASSIGN_SEGMENTS_BY_MODEL_SQL = f"""
WITH {_SCORED_CTE}
SELECT customer_id, model_id, segment FROM labels"""

SEGMENT_RULE_TRACE_SQL = f"""
WITH {_SCORED_CTE}
SELECT h.customer_id, CAST(h.rule_order AS INTEGER) AS rule_order,
       CAST(h.segment AS INTEGER) AS segment, h.rule_order = lb.first_order AS decides
FROM rule_holds h JOIN labels lb ON lb.customer_id = h.customer_id AND lb.model_id = h.model_id
WHERE h.holds AND h.model_id = 'preset_2011'"""

_SEGMENT_AGG = """
seg AS (SELECT kc_monetary_value AS cluster_number, count(DISTINCT customer_id) AS customer_count,
               CAST(sum(CAST(CLV_SQL AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_clv,
               CAST(sum(CAST(monetary_value AS DECIMAL(18,2))) AS DOUBLE) / count(*)
                   AS avg_monetary_value,
               sum(CAST(CLV_SQL AS DECIMAL(18,2))) AS clv_sum,
               sum(CAST(monetary_value AS DECIMAL(18,2))) AS monetary_sum, count(*) AS n
        FROM scored GROUP BY kc_monetary_value)"""

SEGMENT_STATS_SQL = f"""
WITH {_SCORED_CTE}, {_SEGMENT_AGG}
SELECT cluster_number, customer_count, avg_clv, avg_monetary_value FROM seg"""

SEGMENT_COUNTS_SQL = f"""
WITH {_SCORED_CTE}
SELECT kc_monetary_value AS cluster_number, count(*) AS qty_records,
       count(DISTINCT customer_id) AS customer_count
FROM scored GROUP BY kc_monetary_value"""

SEGMENT_REPORT_SQL = f"""
WITH {_SCORED_CTE}, {_SEGMENT_AGG},
r AS (SELECT cluster_number,
             {_ratio_cents("customer_count * 100", "(SELECT sum(customer_count) FROM seg)")}
                 AS percent_of_customers,
             {_ratio_cents("clv_sum", "n", 2)} AS avg_clv,
             {_ratio_cents("monetary_sum", "n", 2)} AS avg_monetary_value
      FROM seg)
SELECT * FROM r ORDER BY avg_clv DESC, cluster_number"""

SEGMENT_REPORT_BY_COUNTRY_SQL = f"""
WITH {_SCORED_CTE},
j AS (SELECT s.*, coalesce(a.Country, 'UNKNOWN') AS country
      FROM scored s LEFT JOIN customer_accounts a ON a.CustomerID = s.customer_id),
g AS (SELECT country, kc_monetary_value AS cluster_number, count(*) AS customers,
             sum(CAST(CLV_SQL AS DECIMAL(18,2))) AS c,
             sum(CAST(monetary_value AS DECIMAL(18,2))) AS m
      FROM j GROUP BY country, kc_monetary_value),
t AS (SELECT *, sum(customers) OVER (PARTITION BY country) AS country_total FROM g)
SELECT country, cluster_number, customers,
       {_ratio_cents("customers * 100", "country_total")} AS percent_of_country,
       {_ratio_cents("c", "customers", 2)} AS avg_clv,
       {_ratio_cents("m", "customers", 2)} AS avg_monetary_value
FROM t"""

_TIERS_CTE = """
base AS (SELECT customer_id, -CAST(recency_dt AS DOUBLE) AS r, CAST(frequency AS DOUBLE) AS f,
                monetary_value / frequency AS m FROM valued_out),
nn AS (SELECT count(*) AS n FROM base),
ranks AS (SELECT customer_id,
                 rank() OVER (ORDER BY r) - 1 AS br,
                 rank() OVER (ORDER BY f) - 1 AS bf,
                 rank() OVER (ORDER BY m) - 1 AS bm FROM base),
tiers AS (SELECT customer_id,
                 CAST(1 + floor(5 * br / n) AS INTEGER) AS r_tier,
                 CAST(1 + floor(5 * bf / n) AS INTEGER) AS f_tier,
                 CAST(1 + floor(5 * bm / n) AS INTEGER) AS m_tier
          FROM ranks, nn),
coded AS (SELECT *, CAST(r_tier AS VARCHAR) || CAST(f_tier AS VARCHAR) || CAST(m_tier AS VARCHAR)
                     AS rfm_code,
                 r_tier = 5 AND f_tier = 5 AND m_tier = 5 AS high_value FROM tiers)"""

RFM_TIERS_SQL = f"WITH {_VALUED_CTE}, {_TIERS_CTE} SELECT * FROM coded"

RFM_BY_SEGMENT_SQL = f"""
WITH {_SCORED_CTE}, {_TIERS_CTE},
g AS (SELECT s.kc_monetary_value AS cluster_number, c.rfm_code, count(*) AS customers
      FROM scored s JOIN coded c USING (customer_id) GROUP BY 1, 2),
t AS (SELECT *, sum(customers) OVER (PARTITION BY cluster_number) AS seg_total FROM g)
SELECT cluster_number, rfm_code, customers,
       {_ratio_cents("customers * 100", "seg_total")} AS share_of_segment
FROM t"""

SEGMENT_RULES_VALIDATION_SQL = """
WITH r AS (SELECT * FROM segment_rules),
per_rule AS (SELECT model_id, rule_order, count(DISTINCT segment) AS segs, count(*) AS nrows,
                    bool_and(feature IS NULL) AS featureless
             FROM r GROUP BY model_id, rule_order),
m AS (SELECT model_id, count(*) AS rules, min(rule_order) AS lo, max(rule_order) AS hi,
             bool_or(segs > 1) AS conflict,
             arg_max(nrows = 1 AND featureless, rule_order) AS catch_all
      FROM per_rule GROUP BY model_id),
cond AS (SELECT model_id, bool_or(k > 1) AS mixed FROM
         (SELECT model_id, rule_order, feature, count(DISTINCT accepts_null) AS k
          FROM r GROUP BY ALL) GROUP BY model_id),
rowf AS (SELECT model_id,
                bool_or(lower_bound IS NOT NULL AND upper_bound IS NOT NULL AND
                        (lower_bound > upper_bound OR (lower_bound = upper_bound AND NOT
                         (coalesce(lower_closed, false) AND coalesce(upper_closed, false)))))
                    AS empty_iv,
                bool_or((lower_closed IS NULL) <> (lower_bound IS NULL)
                        OR (upper_closed IS NULL) <> (upper_bound IS NULL)) AS flag,
                bool_or(feature IS NOT NULL AND feature NOT IN ('frequency', 'recency_dt',
                        'clv_sql', 'avg_revenue', 'first_year', 'first_month', 'first_doy',
                        'first_day', 'last_month', 'last_doy')) AS unknown
         FROM r GROUP BY model_id),
p AS (SELECT m.model_id, CAST(m.rules AS INTEGER) AS rules,
             list_sort(list_filter([
                 CASE WHEN lo <> 1 OR hi <> rules THEN 'order_gap' END,
                 CASE WHEN NOT catch_all THEN 'no_catch_all' END,
                 CASE WHEN mixed THEN 'mixed_null_flag' END,
                 CASE WHEN empty_iv THEN 'empty_interval' END,
                 CASE WHEN flag THEN 'flag_mismatch' END,
                 CASE WHEN conflict THEN 'segment_conflict' END,
                 CASE WHEN unknown THEN 'unknown_feature' END], lambda x: x IS NOT NULL)) AS problems
      FROM m JOIN cond USING (model_id) JOIN rowf USING (model_id))
SELECT model_id, rules, problems, len(problems) = 0 AS valid FROM p"""

TABLE_SUMMARY_SQL = """
WITH q AS (SELECT 'Quantity' AS column_name, CAST(Quantity AS DOUBLE) AS x FROM purchase_lines
           UNION ALL
           SELECT 'UnitPrice', UnitPrice FROM purchase_lines),
s AS (SELECT column_name, CAST(count(x) AS DOUBLE) AS "count", avg(x) AS mean,
             stddev_samp(x) AS stddev, min(x) AS "min",
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
             quantile_cont(x, 0.75) AS q3, max(x) AS "max"
      FROM q GROUP BY column_name)
SELECT column_name, statistic, value FROM s
UNPIVOT INCLUDE NULLS (value FOR statistic IN ("count", mean, stddev, "min", q1 AS '25%',
                                               q2 AS '50%', q3 AS '75%', "max"))"""

CLV_FUNCTION_SQL = f"""
WITH {_VALUED_CTE}
SELECT customer_id, CAST(CLV_SQL AS FLOAT) AS clv_default,
       CAST({_half_up(_CLV.format(m="monetary_value", f="frequency", r="recency_dt",
                                  d="CAST(0.2 AS DOUBLE)"))} AS FLOAT) AS clv_discount_20
FROM valued_out"""

SEGMENT_MIGRATION_SQL = f"""
WITH {scored_cte("b_", "InvoiceDate < TIMESTAMP '2011-07-01 00:00:00'")},
{scored_cte("a_")}
SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
       b.kc_monetary_value AS segment_before, a.kc_monetary_value AS segment_after,
       b.kc_monetary_value IS DISTINCT FROM a.kc_monetary_value AS changed
FROM b_scored b FULL OUTER JOIN a_scored a ON a.customer_id = b.customer_id"""


def _month_end_sql() -> str:
    months = [(2010, 12)] + [(2011, m) for m in range(1, 13)]
    ctes, parts = [], []
    for i, (y, m) in enumerate(months):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        p = f"m{i}_"
        ctes.append(scored_cte(p, f"InvoiceDate < TIMESTAMP '{ny:04d}-{nm:02d}-01 00:00:00'"))
        parts.append(
            f"SELECT DATE '{y:04d}-{m:02d}-01' AS snapshot_month, kc_monetary_value AS cluster_number,"
            f" count(*) AS customers FROM {p}scored GROUP BY kc_monetary_value"
        )
    return (
        "WITH " + ",\n".join(ctes) + ",\nc AS (" + "\nUNION ALL\n".join(parts) + ")\n"
        "SELECT snapshot_month, cluster_number, customers, "
        + _ratio_cents("customers * 100", "total")
        + " AS percent_of_customers FROM (SELECT *, sum(customers) OVER "
        "(PARTITION BY snapshot_month) AS total FROM c)"
    )


SEGMENT_SHARE_BY_MONTH_END_SQL = _month_end_sql()

_SCORED_TYPES = (
    ("customer_id", "bigint"), ("frequency", "bigint"), ("recency_now", "int"),
    ("monetary_value", "double"), ("avg_revenue", "double"),
    ("dt_first_Invoice", "timestamp_ntz"), ("dt_last_Invoice", "timestamp_ntz"),
    ("recency_dt", "float"), ("CLV_SQL", "double"), ("CLV_UDF", "float"),
    ("kc_monetary_value", "int"),
)

AUDIT_PUBLISHED_TABLE_SQL = f"WITH {_SCORED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{name}' AS column_name, '{dtype}' AS data_type, "
    f"count({name}) AS non_null FROM scored"
    for i, (name, dtype) in enumerate(_SCORED_TYPES)
)

# Purchase feed: the first copy of each event, and a payload check written with DuckDB's
# JSON functions.
_FEED_CTE = r"""
first AS (SELECT event_id, payload, arrived_at FROM
            (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, shard, seq) AS k
             FROM purchase_feed)
          WHERE k = 1),
typed AS (SELECT *,
            payload IS NULL OR regexp_replace(payload, '^\s+|\s+$', '', 'g') = '' AS is_missing,
            coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)
                AS is_object,
            CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT'
                 THEN payload END AS j
          FROM first),
fields AS (SELECT *,
            json_type(j, '$.InvoiceNo') AS t_inv, json_type(j, '$.StockCode') AS t_stock,
            json_type(j, '$.Quantity') AS t_qty, json_extract_string(j, '$.Quantity') AS s_qty,
            json_type(j, '$.UnitPrice') AS t_price, json_type(j, '$.InvoiceDate') AS t_date,
            json_extract_string(j, '$.InvoiceDate') AS s_date
          FROM typed),
dated AS (SELECT *,
            CASE WHEN t_date = 'VARCHAR' AND regexp_full_match(s_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(s_date, '%Y-%m-%dT%H:%M:%S')
                 WHEN t_date = 'VARCHAR' AND regexp_full_match(s_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(s_date, '%Y-%m-%d %H:%M:%S')
                 WHEN t_date = 'VARCHAR' AND regexp_full_match(s_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                   THEN try_strptime(s_date, '%d/%m/%Y %H:%M') END AS ts
          FROM fields),
checked AS (SELECT *,
              CASE WHEN is_missing THEN 'missing'
                   WHEN NOT is_object THEN 'unparseable'
                   WHEN NOT (coalesce(t_inv = 'VARCHAR', false) AND coalesce(t_stock = 'VARCHAR', false)
                             AND (coalesce(t_qty IN ('BIGINT', 'UBIGINT'), false)
                                  OR (coalesce(t_qty = 'VARCHAR', false)
                                      AND regexp_full_match(s_qty, '[+-]?\d{1,18}')))
                             AND coalesce(t_price IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
                             AND ts IS NOT NULL) THEN 'invalid_field' END AS reason
            FROM dated),
feed_good AS (SELECT event_id,
                json_extract_string(j, '$.InvoiceNo') AS InvoiceNo,
                json_extract_string(j, '$.StockCode') AS StockCode,
                json_extract_string(j, '$.Description') AS Description,
                CAST(s_qty AS BIGINT) AS Quantity,
                CAST(ts AS TIMESTAMP) AS InvoiceDate,
                CAST(json_extract(j, '$.UnitPrice') AS DOUBLE) AS UnitPrice,
                TRY_CAST(json_extract_string(j, '$.CustomerID') AS BIGINT) AS CustomerID,
                json_extract_string(j, '$.Country') AS Country,
                arrived_at
              FROM checked WHERE reason IS NULL)"""

QUARANTINE_FEED_MESSAGES_SQL = f"""
WITH {_FEED_CTE}
SELECT event_id, reason, payload, arrived_at FROM checked WHERE reason IS NOT NULL"""

INGEST_PURCHASE_FEED_SQL = f"WITH {_FEED_CTE} SELECT * FROM feed_good"

FEED_REDELIVERY_AUDIT_SQL = """
WITH r AS (SELECT shard, event_id,
                  row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, shard, seq) > 1
                      AS redundant
           FROM purchase_feed)
SELECT shard, count(*) AS messages, count(*) FILTER (WHERE redundant) AS redundant_copies,
       count(DISTINCT event_id) AS distinct_events
FROM r GROUP BY shard"""

FEED_LATE_ARRIVALS_SQL = f"""
WITH {_FEED_CTE},
d AS (SELECT arrived_at, epoch_us(arrived_at) - epoch_us(InvoiceDate) AS us FROM feed_good)
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS messages,
       count(*) FILTER (WHERE us > 86400000000) AS late_messages,
       max(us / 3600000000.0) AS max_delay_hours
FROM d GROUP BY 1"""


def _all_channels_sql() -> str:
    union = (
        "all_lines AS (SELECT CustomerID, InvoiceDate, Quantity, UnitPrice FROM purchase_lines "
        "UNION ALL SELECT CustomerID, InvoiceDate, Quantity, UnitPrice FROM feed_good)"
    )
    scored = scored_cte().replace("FROM purchase_lines WHERE", "FROM all_lines WHERE")
    return f"WITH {_FEED_CTE},\n{union},\n{scored}\nSELECT * FROM scored"


CUSTOMER_VALUE_ALL_CHANNELS_SQL = _all_channels_sql()

_STREAM_PROFILE = """
SELECT customer_id, frequency, monetary_value, avg_revenue, dt_first_Invoice, dt_last_Invoice
FROM prof"""

STREAM_CUSTOMER_PROFILES_SQL = f"WITH {_PROFILE_CTE} {_STREAM_PROFILE}"

STREAM_VALID_LINE_COUNTS_SQL = """
SELECT CASE WHEN InvoiceDate IS NULL THEN 'missing_date'
            WHEN Quantity IS NULL OR Quantity <= 0 THEN 'bad_quantity'
            WHEN UnitPrice IS NULL OR UnitPrice <= 0 THEN 'bad_price'
            ELSE 'valid' END AS reason, count(*) AS lines
FROM purchase_lines GROUP BY 1"""

STREAM_DATA_FRESHNESS_SQL = f"""
SELECT max(CAST(InvoiceDate AS DATE)) AS latest_purchase_date,
       max(InvoiceDate) FILTER (WHERE {_VALID}) AS dt_current_date,
       count(*) AS lines_seen
FROM purchase_lines"""

STREAM_FEED_PROFILES_SQL = (
    f"WITH {_FEED_CTE},\n"
    + _profile_cte().replace("FROM purchase_lines WHERE", "FROM feed_good WHERE")
    + _STREAM_PROFILE
)

SEGMENT_TRANSITION_MATRIX_SQL = f"""
WITH m AS ({SEGMENT_MIGRATION_SQL}),
g AS (SELECT segment_before, segment_after, count(*) AS customers FROM m GROUP BY ALL),
t AS (SELECT *, sum(customers) OVER (PARTITION BY segment_before) AS src FROM g)
SELECT segment_before, segment_after, customers,
       {_ratio_cents("customers * 100", "src")} AS share_of_source
FROM t"""

CLV_BY_MARKET_SQL = f"""
WITH {_VALUED_CTE},
x AS (SELECT v.*, m.country AS mkt, m.currency, m.discount_rate,
             {_half_up(_CLV.format(m="v.monetary_value", f="v.frequency", r="v.recency_dt",
                                   d="m.discount_rate"))} AS market_clv
      FROM valued_out v
      LEFT JOIN customer_accounts a ON a.CustomerID = v.customer_id
      LEFT JOIN market_assumptions m ON m.country = a.Country)
SELECT coalesce(mkt, 'UNKNOWN') AS country, currency, discount_rate, count(*) AS customers,
       {_ratio_cents("sum(CAST(CLV_SQL AS DECIMAL(18,2)))", "count(*)", 2)} AS avg_clv_default,
       CASE WHEN count(market_clv) > 0 THEN
         {_ratio_cents("sum(CAST(market_clv AS DECIMAL(18,2)))", "count(market_clv)", 2)} END
           AS avg_clv_market
FROM x GROUP BY ALL"""

CLV_BY_COHORT_SQL = f"""
WITH {_VALUED_CTE}
SELECT date_trunc('month', dt_first_Invoice)::DATE AS cohort_month, count(*) AS customers,
       CAST(sum(CAST(CLV_SQL AS DECIMAL(18,2))) AS DOUBLE) AS total_clv,
       {_ratio_cents("sum(CAST(CLV_SQL AS DECIMAL(18,2)))", "count(*)", 2)} AS avg_clv
FROM valued_out GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate)::DATE AS month
           FROM purchase_lines WHERE {_VALID} AND CustomerID IS NOT NULL),
f AS (SELECT CustomerID, min(month) AS cohort_month FROM a GROUP BY CustomerID),
c AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER)
             AS months_since, count(*) AS active_customers
      FROM a JOIN f USING (CustomerID) GROUP BY ALL),
s AS (SELECT *, max(active_customers) FILTER (WHERE months_since = 0)
                OVER (PARTITION BY cohort_month) AS cohort_size FROM c)
SELECT cohort_month, months_since, active_customers, cohort_size,
       {_ratio_cents("active_customers * 100", "cohort_size")} AS retention_pct
FROM s"""

INPUT_SCHEMA_CHECK_SQL = """
WITH req AS (SELECT * FROM (VALUES ('CustomerID'), ('InvoiceDate'), ('Quantity'), ('UnitPrice'))
             AS t(column_name)),
d AS (SELECT column_name AS c,
             CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                  WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint'
                  WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'VARCHAR' THEN 'string'
                  WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                  WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                  ELSE lower(column_type) END AS t
      FROM (DESCRIBE purchase_lines))
SELECT r.column_name, d.c IS NOT NULL AS found, d.t AS data_type,
       coalesce(CASE r.column_name
         WHEN 'CustomerID' THEN d.t IN ('tinyint', 'smallint', 'int', 'bigint', 'string')
         WHEN 'InvoiceDate' THEN d.t IN ('timestamp', 'timestamp_ntz', 'date')
         ELSE d.t IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double')
              OR d.t LIKE 'decimal%' END, false) AS usable
FROM req r LEFT JOIN d ON lower(d.c) = lower(r.column_name)"""

CLV_PERCENTILE_BANDS_SQL = f"""
WITH {_SCORED_CTE}
SELECT cluster_number, CAST(b AS INTEGER) AS band, q[b] AS clv
FROM (SELECT kc_monetary_value AS cluster_number,
             quantile_cont(CLV_SQL, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
      FROM scored GROUP BY kc_monetary_value),
     (SELECT unnest(range(1, 10)) AS b)"""

CLV_VALUE_CONCENTRATION_SQL = f"""
WITH {_SCORED_CTE},
g AS (SELECT NULL::INTEGER AS cluster_number, CLV_SQL FROM scored
      UNION ALL SELECT kc_monetary_value, CLV_SQL FROM scored),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster_number ORDER BY CLV_SQL DESC) AS rk,
             count(*) OVER (PARTITION BY cluster_number) AS n,
             sum(CAST(CLV_SQL AS DECIMAL(18,2))) OVER (PARTITION BY cluster_number) AS total
      FROM g),
f AS (SELECT unnest([0.01, 0.1, 0.2]) AS top_fraction),
k AS (SELECT DISTINCT cluster_number, n, total, top_fraction,
             greatest(1, CAST(ceil(top_fraction * n) AS BIGINT)) AS k FROM r, f)
SELECT k.cluster_number, k.top_fraction, k.k AS customers,
       CASE WHEN k.total > 0 THEN
         {_ratio_cents("CAST(sum(CAST(r.CLV_SQL AS DECIMAL(18,2))) * 100 AS HUGEINT) * 100",
                       "CAST(k.total * 100 AS HUGEINT)")} END AS value_share_pct
FROM k JOIN r ON r.cluster_number IS NOT DISTINCT FROM k.cluster_number AND r.rk <= k.k
GROUP BY k.cluster_number, k.top_fraction, k.k, k.total"""


CUSTOMER_VALUE_AFTER_RETURNS_SQL = f"""
WITH {_VALUED_CTE},
moves AS (SELECT CustomerID, StockCode, InvoiceDate, UnitPrice, Quantity,
                 row_number() OVER (PARTITION BY CustomerID, StockCode
                                    ORDER BY InvoiceDate, Quantity < 0, UnitPrice DESC) AS step
          FROM purchase_lines
          WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice > 0 AND Quantity <> 0),
sums AS (SELECT *, sum(Quantity) OVER w AS s FROM moves
         WINDOW w AS (PARTITION BY CustomerID, StockCode ORDER BY step)),
lows AS (SELECT *, least(0, min(s) OVER w) AS low FROM sums
         WINDOW w AS (PARTITION BY CustomerID, StockCode ORDER BY step)),
taken AS (SELECT CustomerID, UnitPrice, Quantity,
                 -Quantity - (lag(low, 1, 0) OVER w - low) AS units
          FROM lows WINDOW w AS (PARTITION BY CustomerID, StockCode ORDER BY step)),
back AS (SELECT CustomerID, sum(units) AS units,
                round(sum(CAST(units AS DECIMAL(18,0))
                          * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(18,6))), 2) AS returned
         FROM taken WHERE Quantity < 0 GROUP BY CustomerID),
net AS (SELECT v.*, coalesce(b.units, 0) AS units, coalesce(b.returned, 0) AS returned,
               CAST(CAST(v.monetary_value AS DECIMAL(18,2)) - coalesce(b.returned, 0) AS DOUBLE) AS n
        FROM valued_out v LEFT JOIN back b ON b.CustomerID = v.customer_id)
SELECT customer_id, monetary_value, CAST(units AS BIGINT) AS returned_units,
       CAST(returned AS DOUBLE) AS returned_value, n AS net_value, CLV_SQL,
       {_half_up(_CLV.format(m="n", f="frequency", r="recency_dt", d="CAST(0.1 AS DOUBLE)"))} AS net_clv
FROM net"""

CLV_BACKTEST_SQL = f"""
WITH {scored_cte("", "InvoiceDate < TIMESTAMP '2011-07-01 00:00:00'")},
later AS (SELECT CustomerID, sum({_REV}) AS spend FROM purchase_lines
          WHERE {_VALID} AND InvoiceDate >= TIMESTAMP '2011-07-01 00:00:00' GROUP BY CustomerID),
g AS (SELECT kc_monetary_value AS cluster_number, count(*) AS customers,
             sum(CAST(CLV_SQL AS DECIMAL(18,2))) AS clv, count(CustomerID) AS returning_customers,
             coalesce(sum(spend), 0) AS spend
      FROM scored LEFT JOIN later ON CustomerID = customer_id GROUP BY kc_monetary_value)
SELECT cluster_number, customers, {_ratio_cents("clv", "customers", 2)} AS avg_clv,
       returning_customers, {_ratio_cents("spend", "customers", 4)} AS avg_later_spend,
       CASE WHEN sum(spend) OVER () > 0 THEN
         {_ratio_cents("spend * 1000000", "CAST(sum(spend) OVER () * 10000 AS HUGEINT)")} END
         AS percent_of_later_spend
FROM g"""

ESTIMATE_CLV_INPUTS_SQL = f"""
WITH {_VALUED_CTE},
g AS (SELECT coalesce(a.Country, 'UNKNOWN') AS country, count(*) AS customers,
             sum(monetary_value) / sum(frequency) AS revenue_per_purchase,
             avg(date_diff('day', CAST(dt_first_Invoice AS DATE), CAST(dt_last_Invoice AS DATE)) / 365.0)
                 AS lifetime_years,
             avg(acquisition_cost) AS acquisition_cost,
             avg(CASE WHEN dt_last_Invoice >= DATE '2011-07-01' THEN 1.0 ELSE 0.0 END)
                 FILTER (WHERE dt_first_Invoice < DATE '2011-07-01') AS retention_rate
      FROM valued_out LEFT JOIN customer_accounts a ON a.CustomerID = customer_id GROUP BY 1)
SELECT *, (revenue_per_purchase * lifetime_years - acquisition_cost) / (1 + 0.1 - retention_rate)
          AS market_clv
FROM g"""


def _report_of_run(month: str) -> str:
    """The segment report of a run at the end of ``month`` over the lines landed by then; no rows when
    nothing landed in that month."""
    end = f"(DATE '{month}' + INTERVAL 1 MONTH)"
    return f"""(WITH {scored_cte("", f"ingested_at < {end}")}
SELECT CAST({end} AS DATE) AS run_date, kc_monetary_value AS cluster_number,
       {_ratio_cents("count(*) * 100", "(SELECT count(*) FROM scored)")} AS percent_of_customers,
       {_ratio_cents("sum(CAST(CLV_SQL AS DECIMAL(18,2)))", "count(*)", 2)} AS avg_clv,
       {_ratio_cents("sum(CAST(monetary_value AS DECIMAL(18,2)))", "count(*)", 2)} AS avg_monetary_value
FROM scored
WHERE EXISTS (FROM purchase_lines WHERE date_trunc('month', ingested_at) = DATE '{month}')
GROUP BY kc_monetary_value)"""


SEGMENT_REPORT_HISTORY_SQL = "\nUNION ALL\n".join(
    _report_of_run(month)
    for month in ("2010-12-01", *(f"2011-{m:02}-01" for m in range(1, 13)), "2012-01-01", "2012-02-01")
)


_TIDY = "nullif(upper(regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')), '')"

CURATE_PURCHASE_LINES_SQL = f"""
SELECT InvoiceNo, StockCode, {_TIDY.format(c="Description")} AS Description, Quantity, InvoiceDate,
       UnitPrice, CustomerID, {_TIDY.format(c="Country")} AS Country, min(ingested_at) AS ingested_at,
       CAST({_REV} AS DOUBLE) AS revenue, CAST(date_trunc('month', InvoiceDate) AS DATE) AS purchase_month
FROM purchase_lines WHERE {_VALID}
GROUP BY InvoiceNo, StockCode, 3, Quantity, InvoiceDate, UnitPrice, CustomerID, 8"""

CUSTOMER_VALUE_DASHBOARD_SQL = f"""
WITH {_SCORED_CTE},
l AS (SELECT CAST(date_trunc('month', v.InvoiceDate) AS DATE) AS month,
             coalesce(a.Country, 'UNKNOWN') AS country, kc_monetary_value AS cluster_number,
             v.CustomerID AS c, v.InvoiceDate AS t, rev
      FROM v JOIN scored ON customer_id = v.CustomerID
      LEFT JOIN customer_accounts a ON a.CustomerID = v.CustomerID)
SELECT month, country, cluster_number, count(DISTINCT c) AS customers,
       count(DISTINCT (c, t)) AS purchases, CAST(round(sum(rev), 2) AS DOUBLE) AS revenue
FROM l GROUP BY CUBE (month, country, cluster_number) HAVING count(*) > 0"""

SEGMENT_PRODUCT_PREFERENCES_SQL = f"""
WITH {_SCORED_CTE},
p AS (SELECT DISTINCT CustomerID, StockCode FROM purchase_lines WHERE {_VALID}),
b AS (SELECT kc_monetary_value AS s, StockCode, count(*) AS buyers
      FROM p JOIN scored ON customer_id = CustomerID GROUP BY ALL),
n AS (SELECT StockCode, max(Description) AS description FROM purchase_lines WHERE {_VALID} GROUP BY 1),
z AS (SELECT kc_monetary_value AS s, count(*) AS size FROM scored GROUP BY 1)
SELECT b.s AS cluster_number, b.StockCode AS stock_code, description, buyers,
       buyers / size AS share_of_segment,
       buyers / size / (sum(buyers) OVER (PARTITION BY b.StockCode) / (SELECT count(*) FROM scored)) AS lift
FROM b JOIN z USING (s) JOIN n USING (StockCode)"""


def _segments_at(date: str) -> str:
    return f"""(WITH {scored_cte("", f"InvoiceDate < TIMESTAMP '{date}'")}
SELECT customer_id, kc_monetary_value AS segment, DATE '{date}' AS cut FROM scored)"""


CUSTOMER_SEGMENT_TIMELINE_SQL = f"""
WITH s AS ({" UNION ALL ".join(_segments_at(f"{2011 + m // 12}-{m % 12 + 1:02}-01") for m in range(13))}),
changes AS (SELECT *, lag(segment) OVER w IS DISTINCT FROM segment AS starts FROM s
            WINDOW w AS (PARTITION BY customer_id ORDER BY cut))
SELECT customer_id, segment, cut AS valid_from,
       lead(cut) OVER (PARTITION BY customer_id ORDER BY cut) AS valid_to
FROM changes WHERE starts"""
