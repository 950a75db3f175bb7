"""Independent SQL statements of what the core jobs compute.

They run on DuckDB over the raw tables registered as views under their own
names (pos_store, pos_employee, pos_product, pos_customer, pos_line) and use
the default parameters: age year 2022, line threshold 1000, as-of date
2022-05-01. Tests compare each job with its statement. They are written from
the definitions, not from the Spark code, and number orders with a plain
window, which is fine on one machine.
"""

# Shared common table expressions: cleaned lines, channels and numbered orders.
SALES_CTES = """
converted AS (
    SELECT *,
        strptime(transaction_date || ' ' ||
            CASE WHEN length(transaction_time) - length(replace(transaction_time, ':', '')) = 1
                 THEN transaction_time || ':00' ELSE transaction_time END,
            '%m/%d/%Y %H:%M:%S') AS time,
        CAST(regexp_replace(unit_price, ',', '.') AS DECIMAL(18,4)) AS price,
        CASE promo_item_yn WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_promo
    FROM pos_line
),
sale_keys AS (
    SELECT DISTINCT transaction_id, transaction_date, transaction_time, store_id, staff_id,
        customer_id, product_id, quantity_sold, price, is_promo, time
    FROM converted
    WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
      AND transaction_time IS NOT NULL AND store_id IS NOT NULL AND staff_id IS NOT NULL
      AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity_sold IS NOT NULL
      AND price IS NOT NULL AND is_promo IS NOT NULL AND time IS NOT NULL
),
clean_sales AS (
    SELECT transaction_id AS id, customer_id, is_promo, price, product_id,
        quantity_sold AS quantity, staff_id, store_id, time
    FROM sale_keys
),
heavy AS (
    SELECT customer_id, count(*) AS count FROM clean_sales
    GROUP BY customer_id HAVING count(*) > 1000
),
channel_lines AS (
    SELECT CASE WHEN h.customer_id IS NULL THEN 'B2C' ELSE 'B2B' END AS channel,
        s.id, s.customer_id, s.is_promo, s.price, s.product_id, s.quantity, s.staff_id,
        s.store_id, s.time
    FROM clean_sales s LEFT JOIN heavy h ON s.customer_id = h.customer_id
),
numbered AS (
    SELECT channel,
        dense_rank() OVER (PARTITION BY channel
            ORDER BY time, id, store_id, staff_id, customer_id) AS id,
        customer_id, is_promo, price, product_id, quantity, staff_id, store_id, time
    FROM channel_lines
),
order_totals AS (
    SELECT channel, id, CAST(sum(quantity) AS BIGINT) AS quantity,
        CAST(round(sum(quantity * price), 2) AS DECIMAL(18,2)) AS total, min(time) AS time
    FROM numbered GROUP BY channel, id
),
daily AS (
    SELECT channel, CAST(time AS DATE) AS date, CAST(sum(quantity) AS BIGINT) AS quantity,
        CAST(round(sum(total), 2) AS DECIMAL(18,2)) AS total
    FROM order_totals GROUP BY channel, CAST(time AS DATE)
),
monthly AS (
    SELECT channel, CAST(date_trunc('month', date) AS DATE) AS month,
        CAST(sum(quantity) AS BIGINT) AS quantity,
        CAST(round(sum(total), 2) AS DECIMAL(18,2)) AS total
    FROM daily GROUP BY channel, CAST(date_trunc('month', date) AS DATE)
)
"""

DIMENSION_CTES = """
customer_dim AS (
    SELECT customer_id AS id, home_store AS store, gender, since,
        CAST(2022 - year(birthdate) AS INTEGER) AS age
    FROM (
        SELECT DISTINCT customer_id, home_store, customer_first_name, customer_email,
            CAST(strptime(customer_since, '%m/%d/%Y') AS DATE) AS since, loyalty_card_number,
            CAST(strptime(birthdate, '%m/%d/%Y') AS DATE) AS birthdate,
            regexp_replace(gender, 'Not Specified', 'na') AS gender
        FROM pos_customer
    ) c
    WHERE customer_id IS NOT NULL AND home_store IS NOT NULL
      AND customer_first_name IS NOT NULL AND customer_email IS NOT NULL
      AND since IS NOT NULL AND loyalty_card_number IS NOT NULL
      AND birthdate IS NOT NULL AND gender IS NOT NULL
),
store_dim AS (
    SELECT DISTINCT store_id AS id, store_type AS type, store_square_feet AS square_feet,
        store_address AS address, store_longitude AS longitude, store_latitude AS latitude,
        manager
    FROM pos_store
),
employee_dim AS (
    SELECT DISTINCT staff_id AS id, position, onboard
    FROM (SELECT staff_id, position, CAST(strptime(start_date, '%m/%d/%Y') AS DATE) AS onboard
          FROM pos_employee) e
    WHERE staff_id IS NOT NULL AND position IS NOT NULL AND onboard IS NOT NULL
),
product_flags AS (
    SELECT product_id, product_group, product_category, product_type, product,
        product_description, unit_of_measure, current_cost, current_wholesale_price,
        current_retail_price,
        CASE tax_exempt_yn WHEN 'Y' THEN true WHEN 'N' THEN false END AS tax_exempt_yn,
        CASE promo_yn WHEN 'Y' THEN true WHEN 'N' THEN false END AS promo_yn,
        CASE new_product_yn WHEN 'Y' THEN true WHEN 'N' THEN false END AS new_product_yn
    FROM pos_product
),
product_dim AS (
    SELECT product_id AS id, product_group AS "group", product_category AS category,
        product_type AS type, product AS name, unit_of_measure AS unit, current_cost AS cost,
        current_wholesale_price AS wholesale, current_retail_price AS retail,
        tax_exempt_yn AS is_tax_exempt, promo_yn AS is_promo, new_product_yn AS is_new
    FROM (SELECT DISTINCT * FROM product_flags
          WHERE product_id IS NOT NULL AND product_group IS NOT NULL
            AND product_category IS NOT NULL AND product_type IS NOT NULL
            AND product IS NOT NULL AND product_description IS NOT NULL
            AND unit_of_measure IS NOT NULL AND current_cost IS NOT NULL
            AND current_wholesale_price IS NOT NULL AND current_retail_price IS NOT NULL
            AND tax_exempt_yn IS NOT NULL AND promo_yn IS NOT NULL
            AND new_product_yn IS NOT NULL) p
)
"""

WITH_ALL = "WITH " + SALES_CTES + "," + DIMENSION_CTES

CLEAN_CUSTOMER_SQL = WITH_ALL + "SELECT * FROM customer_dim"
CLEAN_STORE_SQL = WITH_ALL + "SELECT * FROM store_dim"
CLEAN_EMPLOYEE_SQL = WITH_ALL + "SELECT * FROM employee_dim"
CLEAN_PRODUCT_SQL = WITH_ALL + "SELECT * FROM product_dim"
CLEAN_SALES_SQL = WITH_ALL + "SELECT * FROM clean_sales"
NON_RETAIL_CUSTOMERS_SQL = WITH_ALL + "SELECT customer_id, CAST(count AS BIGINT) AS count FROM heavy"
SPLIT_CHANNELS_SQL = WITH_ALL + "SELECT * FROM channel_lines"
ASSIGN_ORDER_IDS_SQL = WITH_ALL + "SELECT * FROM numbered"
NEAR_DUPLICATE_LINES_SQL = WITH_ALL + """
SELECT id, customer_id, is_promo, price, product_id, quantity, staff_id, store_id, time,
    CAST(count(*) AS BIGINT) AS copies
FROM clean_sales
GROUP BY id, customer_id, is_promo, price, product_id, quantity, staff_id, store_id, time
HAVING count(*) > 1
"""
TOTAL_BY_ORDER_SQL = WITH_ALL + "SELECT channel, id, quantity, total, time FROM order_totals"
ORDER_BY_DATE_SQL = WITH_ALL + "SELECT * FROM daily"
ORDER_BY_MONTH_SQL = WITH_ALL + "SELECT * FROM monthly"
B2C_ORDER_BY_MONTH_SQL = WITH_ALL + "SELECT month, quantity, total FROM monthly WHERE channel = 'B2C'"
TOTAL_BY_PRODUCT_SQL = WITH_ALL + """
SELECT s.channel, s.product_id, s.quantity, s.total, p."group", p.category, p.type, p.name,
    p.unit, p.cost, p.wholesale, p.retail, p.is_tax_exempt
FROM (SELECT channel, product_id, CAST(sum(quantity) AS BIGINT) AS quantity,
          CAST(round(sum(quantity * price), 2) AS DECIMAL(18,2)) AS total
      FROM numbered GROUP BY channel, product_id) s
JOIN product_dim p ON s.product_id = p.id
"""
TOTAL_BY_CUSTOMER_SQL = WITH_ALL + """
SELECT s.channel, s.customer_id, s.quantity, s.total, c.store, c.gender, c.since, c.age
FROM (SELECT channel, customer_id, CAST(sum(quantity) AS BIGINT) AS quantity,
          CAST(round(sum(quantity * price), 2) AS DECIMAL(18,2)) AS total
      FROM numbered GROUP BY channel, customer_id) s
JOIN customer_dim c ON s.customer_id = c.id
"""
TOTAL_BY_STORE_SQL = WITH_ALL + """
SELECT s.channel, s.store_id, s.quantity, s.total, s.customers, d.type, d.square_feet,
    d.address, d.longitude, d.latitude, d.manager
FROM (SELECT channel, store_id, CAST(sum(quantity) AS BIGINT) AS quantity,
          CAST(round(sum(quantity * price), 2) AS DECIMAL(18,2)) AS total,
          CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
      FROM numbered GROUP BY channel, store_id) s
JOIN store_dim d ON s.store_id = d.id
"""
CUSTOMER_PER_STORE_SQL = WITH_ALL + """
SELECT c.store, d.address, d.latitude, d.longitude, c.count
FROM (SELECT store, CAST(count(*) AS BIGINT) AS count FROM customer_dim GROUP BY store) c
JOIN store_dim d ON c.store = d.id
"""
NON_RETAIL_ORDERS_SQL = WITH_ALL + """
SELECT customer_id, CAST(count(DISTINCT id) AS BIGINT) AS count
FROM numbered WHERE channel = 'B2B' GROUP BY customer_id
"""
PRICE_LIST_GAP_SQL = WITH_ALL + """
SELECT channel, product_id, quantity, total, list_total,
    CAST(total - list_total AS DECIMAL(18,2)) AS gap
FROM (SELECT s.channel, s.product_id, s.quantity, s.total,
          CAST(round(s.quantity * p.retail, 2) AS DECIMAL(18,2)) AS list_total
      FROM (SELECT channel, product_id, CAST(sum(quantity) AS BIGINT) AS quantity,
                CAST(round(sum(quantity * price), 2) AS DECIMAL(18,2)) AS total
            FROM numbered GROUP BY channel, product_id) s
      JOIN product_dim p ON s.product_id = p.id) t
"""
UNSOLD_PRODUCTS_SQL = WITH_ALL + """
SELECT ch.channel, p.id, p."group", p.category, p.name
FROM (SELECT DISTINCT channel FROM numbered) ch, product_dim p
WHERE NOT EXISTS (SELECT 1 FROM numbered n WHERE n.channel = ch.channel AND n.product_id = p.id)
"""
CUSTOMERS_WITHOUT_PURCHASE_SQL = WITH_ALL + """
SELECT id, min(since) AS since FROM customer_dim
WHERE id NOT IN (SELECT customer_id FROM clean_sales)
GROUP BY id
"""

# RFM: metrics at line grain (each line adds its order's total), scores in
# rank form, segments from the R/F grid.
RFM_CTES = """,
b2c_lines AS (SELECT * FROM numbered WHERE channel = 'B2C'),
b2c_orders AS (SELECT * FROM order_totals WHERE channel = 'B2C'),
rfm AS (
    SELECT l.customer_id,
        CAST(date_sub('day', max(l.time), TIMESTAMP '2022-05-01 00:00:00') AS BIGINT) AS recency,
        CAST(count(*) AS BIGINT) AS frequency,
        CAST(sum(o.total) AS DECIMAL(18,2)) AS monetary
    FROM b2c_lines l JOIN b2c_orders o ON l.id = o.id
    GROUP BY l.customer_id
),
rfm_by_order AS (
    SELECT customer_id,
        CAST(date_sub('day', max(time), TIMESTAMP '2022-05-01 00:00:00') AS BIGINT) AS recency,
        CAST(count(*) AS BIGINT) AS frequency,
        CAST(sum(total) AS DECIMAL(18,2)) AS monetary
    FROM (SELECT l.customer_id, o.id, o.total, o.time
          FROM (SELECT DISTINCT id, customer_id FROM b2c_lines) l
          JOIN b2c_orders o ON l.id = o.id) t
    GROUP BY customer_id
),
ranked AS (
    SELECT *, count(*) OVER () AS n,
        row_number() OVER (ORDER BY recency, frequency DESC, customer_id) AS r,
        rank() OVER (ORDER BY frequency) AS kf,
        rank() OVER (ORDER BY monetary) AS km
    FROM rfm
),
scores AS (
    SELECT customer_id, recency, frequency, monetary,
        CAST(6 - greatest(1, ceil(5 * (r - 1) / (n - 1)::DOUBLE)) AS INTEGER) AS R,
        CAST(greatest(1, ceil(5 * (kf - 1) / (n - 1)::DOUBLE)) AS INTEGER) AS F,
        CAST(greatest(1, ceil(5 * (km - 1) / (n - 1)::DOUBLE)) AS INTEGER) AS M
    FROM ranked
),
segments AS (
    SELECT *, CAST(R AS VARCHAR) || CAST(F AS VARCHAR) AS RFM,
        CASE
            WHEN R <= 2 AND F <= 2 THEN 'hibernating'
            WHEN R <= 2 AND F <= 4 THEN 'at_Risk'
            WHEN R <= 2 THEN 'cant_loose'
            WHEN R = 3 AND F <= 2 THEN 'about_to_sleep'
            WHEN R = 3 AND F = 3 THEN 'need_attention'
            WHEN R IN (3, 4) AND F >= 4 THEN 'loyal_customers'
            WHEN R = 4 AND F = 1 THEN 'promising'
            WHEN R = 5 AND F = 1 THEN 'new_customers'
            WHEN F IN (2, 3) THEN 'potential_loyalists'
            ELSE 'champions'
        END AS segment
    FROM scores
)
"""

WITH_RFM = WITH_ALL + RFM_CTES

RFM_METRICS_SQL = WITH_RFM + "SELECT * FROM rfm"
RFM_METRICS_BY_ORDER_SQL = WITH_RFM + "SELECT * FROM rfm_by_order"
RFM_SCORES_SQL = WITH_RFM + "SELECT * FROM scores"
RFM_SEGMENTS_SQL = WITH_RFM + "SELECT * FROM segments"
SEGMENT_COUNT_SQL = WITH_RFM + (
    "SELECT segment, CAST(count(*) AS BIGINT) AS count FROM segments GROUP BY segment"
)
RFM_POINTS_SQL = WITH_RFM + (
    "SELECT customer_id, recency, frequency, monetary, segment FROM segments"
)
SEGMENT_SHARE_SQL = WITH_RFM + """
SELECT segment, count, count / sum(count) OVER () AS share
FROM (SELECT segment, CAST(count(*) AS BIGINT) AS count FROM segments GROUP BY segment) c
"""

# B2C summary tables that the chart datasets read.
TOTALS_CTES = """,
store_totals AS (""" + TOTAL_BY_STORE_SQL.replace(WITH_ALL, "") + """),
customer_totals AS (""" + TOTAL_BY_CUSTOMER_SQL.replace(WITH_ALL, "") + """),
product_totals AS (""" + TOTAL_BY_PRODUCT_SQL.replace(WITH_ALL, "") + """),
b2c_store AS (SELECT * FROM store_totals WHERE channel = 'B2C'),
b2c_customer AS (SELECT * FROM customer_totals WHERE channel = 'B2C'),
b2c_product AS (SELECT * FROM product_totals WHERE channel = 'B2C')
"""

WITH_TOTALS = WITH_RFM + TOTALS_CTES

STORE_SHARE_SQL = WITH_TOTALS + """
SELECT store_id, address, customers, total,
    customers / sum(customers) OVER () AS customer_share,
    CAST(total AS DOUBLE) / sum(CAST(total AS DOUBLE)) OVER () AS revenue_share
FROM b2c_store
"""
STORE_CENTROID_SQL = WITH_TOTALS + """
SELECT avg(latitude) AS latitude, avg(longitude) AS longitude FROM b2c_store
"""
STORE_MARKERS_SQL = WITH_TOTALS + """
SELECT store_id, latitude, longitude,
    address || ' (' || CAST(customers AS VARCHAR) || ' customers, '
        || CAST(total AS VARCHAR) || '$ in sales)' AS label
FROM b2c_store
"""
SALES_TREND_SQL = WITH_TOTALS + """,
series AS (
    SELECT 'day' AS grain, date, quantity, total FROM daily WHERE channel = 'B2C'
    UNION ALL
    SELECT 'month' AS grain, month AS date, quantity, total FROM monthly WHERE channel = 'B2C'
),
latest AS (SELECT grain, max(date) AS d FROM series GROUP BY grain),
periods AS (
    SELECT grain, '1m' AS period, CAST(d - INTERVAL 1 MONTH AS DATE) AS start FROM latest
    UNION ALL SELECT grain, '3m', CAST(d - INTERVAL 3 MONTH AS DATE) FROM latest
    UNION ALL SELECT grain, '6m', CAST(d - INTERVAL 6 MONTH AS DATE) FROM latest
    UNION ALL SELECT grain, 'ytd', CAST(date_trunc('year', d) AS DATE) FROM latest
    UNION ALL SELECT grain, '1y', CAST(d - INTERVAL 12 MONTH AS DATE) FROM latest
    UNION ALL SELECT grain, 'all', NULL FROM latest
)
SELECT s.grain, p.period, s.date, s.quantity, s.total
FROM series s JOIN periods p ON s.grain = p.grain
WHERE p.start IS NULL OR s.date >= p.start
"""


def _histogram_sql(source: str, measures: list[str], count_name: str) -> str:
    """Histogram of 50 equal-width bins per measure over a B2C totals table."""
    unions = " UNION ALL ".join(
        f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM {source}" for m in measures
    )
    return WITH_TOTALS + f""",
long AS (SELECT * FROM ({unions}) u WHERE v IS NOT NULL),
ranges AS (SELECT measure, min(v) AS a, max(v) AS b FROM long GROUP BY measure),
guessed AS (
    SELECT l.measure, l.v, r.a, r.b, (r.b - r.a) / 50 AS w,
        least(50, CAST(floor((l.v - r.a) / ((r.b - r.a) / 50)) AS INTEGER) + 1) AS g
    FROM long l JOIN ranges r ON l.measure = r.measure WHERE r.b > r.a
),
binned AS (
    SELECT measure, a, b,
        CASE WHEN v < a + (g - 1) * w THEN g - 1
             WHEN v >= a + g * w AND g < 50 THEN g + 1 ELSE g END AS bin
    FROM guessed
    UNION ALL
    SELECT l.measure, r.a, r.b, 1 FROM long l JOIN ranges r ON l.measure = r.measure
    WHERE r.b = r.a
)
SELECT measure, CAST(bin AS INTEGER) AS bin, a + (bin - 1) * ((b - a) / 50) AS lower,
    a + bin * ((b - a) / 50) AS upper, CAST(count(*) AS BIGINT) AS {count_name}
FROM binned GROUP BY measure, bin, a, b
"""


CUSTOMER_HISTOGRAM_SQL = _histogram_sql("b2c_customer", ["quantity", "total", "age"], "customers")
PRODUCT_HISTOGRAM_SQL = _histogram_sql("b2c_product", ["quantity", "total"], "products")


def _box_sql(long_sql: str, keys: list[str]) -> str:
    """Box statistics per key over a long table (keys..., v) given as a query."""
    k = ", ".join(keys)
    on = " AND ".join(f"l.{c} = q.{c}" for c in keys)
    return WITH_TOTALS + f""",
long AS (SELECT * FROM ({long_sql}) u WHERE v IS NOT NULL),
q AS (
    SELECT {k}, CAST(count(*) AS BIGINT) AS n, quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM long GROUP BY {k}
),
w AS (
    SELECT {", ".join("q." + c for c in keys)}, q.n, q.q1, q.median, q.q3,
        min(CASE WHEN l.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.v END) AS lower_whisker,
        max(CASE WHEN l.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.v END) AS upper_whisker
    FROM long l JOIN q ON {on}
    GROUP BY {", ".join("q." + c for c in keys)}, q.n, q.q1, q.median, q.q3
)
SELECT {", ".join("w." + c for c in keys)}, w.n, w.q1, w.median, w.q3, w.lower_whisker,
    w.upper_whisker,
    CAST(sum(CASE WHEN l.v < w.lower_whisker OR l.v > w.upper_whisker THEN 1 ELSE 0 END)
        AS BIGINT) AS outliers
FROM long l JOIN w ON {on.replace("q.", "w.")}
GROUP BY {", ".join("w." + c for c in keys)}, w.n, w.q1, w.median, w.q3, w.lower_whisker,
    w.upper_whisker
"""


BOX_STATS_SQL = _box_sql(
    " UNION ALL ".join(
        [
            "SELECT 'customer' AS source, 'quantity' AS measure, CAST(quantity AS DOUBLE) AS v FROM b2c_customer",
            "SELECT 'customer', 'total', CAST(total AS DOUBLE) FROM b2c_customer",
            "SELECT 'customer', 'age', CAST(age AS DOUBLE) FROM b2c_customer",
            "SELECT 'product', 'quantity', CAST(quantity AS DOUBLE) FROM b2c_product",
            "SELECT 'product', 'total', CAST(total AS DOUBLE) FROM b2c_product",
        ]
    ),
    ["source", "measure"],
)
SEGMENT_BOX_STATS_SQL = _box_sql(
    " UNION ALL ".join(
        [
            "SELECT segment, 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM segments",
            "SELECT segment, 'frequency', CAST(frequency AS DOUBLE) FROM segments",
            "SELECT segment, 'monetary', CAST(monetary AS DOUBLE) FROM segments",
        ]
    ),
    ["segment", "metric"],
)
GENDER_SHARE_SQL = WITH_TOTALS + """
SELECT gender, CAST(count(*) AS BIGINT) AS customers,
    count(*) / sum(count(*)) OVER () AS share
FROM b2c_customer GROUP BY gender
"""
SALES_BY_AGE_GENDER_SQL = WITH_TOTALS + """
SELECT age, gender, CAST(sum(total) AS DECIMAL(18,2)) AS total,
    CAST(count(*) AS BIGINT) AS customers
FROM b2c_customer GROUP BY age, gender
"""
AGE_GENDER_PROFILE_SQL = WITH_TOTALS + """
SELECT gender, CAST(count(*) AS BIGINT) AS customers, avg(age) AS mean_age,
    min(age) AS min_age, max(age) AS max_age
FROM b2c_customer GROUP BY gender
"""
AGE_DENSITY_BY_GENDER_SQL = WITH_TOTALS + """,
aged AS (SELECT gender, age FROM b2c_customer WHERE age IS NOT NULL),
params AS (
    SELECT gender, count(*) AS n, min(age) AS lo, max(age) AS hi,
        1.059 * least(stddev_samp(age),
            (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) / 1.349)
            * pow(count(*), -0.2) AS h0
    FROM aged GROUP BY gender
),
p AS (SELECT gender, n, lo, hi, CASE WHEN h0 IS NULL OR h0 = 0 THEN 1.0 ELSE h0 END AS h
      FROM params),
grid AS (SELECT gender, n, h, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS x FROM p)
SELECT g.gender, g.x AS age,
    sum(exp(-0.5 * ((g.x - a.age) / g.h) * ((g.x - a.age) / g.h)) / sqrt(2 * pi()))
        / (g.n * g.h) AS density
FROM grid g JOIN aged a ON g.gender = a.gender
GROUP BY g.gender, g.x, g.n, g.h
"""
PRODUCT_MIX_SQL = WITH_TOTALS + """,
long AS (
    SELECT 'group' AS dimension, "group" AS value FROM b2c_product
    UNION ALL SELECT 'category', category FROM b2c_product
    UNION ALL SELECT 'type', type FROM b2c_product
    UNION ALL SELECT 'is_tax_exempt', CAST(is_tax_exempt AS VARCHAR) FROM b2c_product
)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS products,
    count(*) / (SELECT count(*) FROM b2c_product) AS share
FROM long GROUP BY dimension, value
"""
SALES_BY_GROUP_CATEGORY_SQL = WITH_TOTALS + """
SELECT "group", category, CAST(sum(total) AS DECIMAL(18,2)) AS total,
    CAST(count(*) AS BIGINT) AS products
FROM b2c_product GROUP BY "group", category
"""
SALES_BY_COST_BIN_SQL = WITH_TOTALS + """,
vals AS (SELECT "group", total, CAST(cost AS DOUBLE) AS v FROM b2c_product WHERE cost IS NOT NULL),
r AS (SELECT min(v) AS a, max(v) AS b FROM vals),
guessed AS (
    SELECT vals.*, r.a, r.b, (r.b - r.a) / 50 AS w,
        CASE WHEN r.b = r.a THEN 1
             ELSE least(50, CAST(floor((v - r.a) / ((r.b - r.a) / 50)) AS INTEGER) + 1) END AS g
    FROM vals, r
),
binned AS (
    SELECT "group", total, a, b,
        CASE WHEN b = a THEN 1
             WHEN v < a + (g - 1) * w THEN g - 1
             WHEN v >= a + g * w AND g < 50 THEN g + 1 ELSE g END AS bin
    FROM guessed
)
SELECT CAST(bin AS INTEGER) AS bin, "group", a + (bin - 1) * ((b - a) / 50) AS lower,
    a + bin * ((b - a) / 50) AS upper, CAST(sum(total) AS DECIMAL(18,2)) AS total
FROM binned GROUP BY bin, "group", a, b
"""

SIX_MONTH_STORE_MARGIN_SQL = WITH_TOTALS + """,
bounds AS (SELECT max(CAST(time AS DATE)) AS d FROM numbered),
cost AS (SELECT id, min(cost) AS cost FROM product_dim GROUP BY id),
per_store AS (
    SELECT n.channel, n.store_id,
        CAST(round(sum(n.quantity * n.price), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(round(sum(n.quantity * c.cost), 2) AS DECIMAL(18,2)) AS cost
    FROM numbered n JOIN cost c ON n.product_id = c.id, bounds b
    WHERE CAST(n.time AS DATE) >= CAST(b.d - INTERVAL 6 MONTH AS DATE)
      AND CAST(n.time AS DATE) <= b.d
    GROUP BY n.channel, n.store_id
)
SELECT channel, store_id, revenue, cost, CAST(revenue - cost AS DECIMAL(18,2)) AS profit,
    CASE WHEN revenue = 0 THEN NULL
         ELSE CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin,
    CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER (PARTITION BY channel)
        AS revenue_share
FROM per_store
"""
MONTHLY_COHORT_RETENTION_SQL = WITH_TOTALS + """,
active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', time) AS DATE) AS month
    FROM numbered WHERE channel = 'B2C'
),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort),
last AS (SELECT max(month) AS l FROM active),
grid AS (
    SELECT s.cohort, s.customers,
        CAST(unnest(generate_series(s.cohort, l.l, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes s, last l
),
counts AS (
    SELECT c.cohort, a.month, count(*) AS active
    FROM active a JOIN cohorts c ON a.customer_id = c.customer_id
    GROUP BY c.cohort, a.month
)
SELECT g.cohort, g.month,
    CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since,
    CAST(g.customers AS BIGINT) AS customers,
    CAST(coalesce(c.active, 0) AS BIGINT) AS active,
    coalesce(c.active, 0) / g.customers AS retention
FROM grid g LEFT JOIN counts c ON g.cohort = c.cohort AND g.month = c.month
"""
STAFF_Q1_COMMISSION_SQL = WITH_TOTALS + """,
tagged AS (
    SELECT CASE WHEN time >= TIMESTAMP '2021-01-01' AND time < TIMESTAMP '2021-04-01' THEN '2021Q1'
                WHEN time >= TIMESTAMP '2022-01-01' AND time < TIMESTAMP '2022-04-01' THEN '2022Q1'
           END AS quarter, staff_id, quantity, price
    FROM numbered
),
per_staff AS (
    SELECT quarter, staff_id, CAST(round(sum(quantity * price), 2) AS DECIMAL(18,2)) AS revenue
    FROM tagged WHERE quarter IS NOT NULL GROUP BY quarter, staff_id
)
SELECT quarter, staff_id, revenue,
    CAST(round(revenue * 0.05, 2) AS DECIMAL(18,2)) AS commission,
    CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER (PARTITION BY quarter) AS share,
    CAST(rank() OVER (PARTITION BY quarter ORDER BY revenue DESC) AS INTEGER) AS rank
FROM per_staff
"""
LATE_EXPORT_LINES_SQL = """
WITH dated AS (
    SELECT export_file, CAST(strptime(transaction_date, '%m/%d/%Y') AS DATE) AS sale,
        CAST(regexp_extract(export_file, '(\\d{4})', 1) AS INTEGER) AS file_year,
        CAST(timezone('UTC', exported_at) AS DATE) AS exported
    FROM pos_line WHERE transaction_date IS NOT NULL
)
SELECT export_file, CAST(year(sale) AS INTEGER) AS sale_year, CAST(count(*) AS BIGINT) AS lines,
    CAST(sum(CASE WHEN year(sale) < file_year THEN 1 ELSE 0 END) AS BIGINT) AS late,
    CAST(max(date_diff('day', sale, exported)) AS INTEGER) AS max_delay_days
FROM dated GROUP BY export_file, year(sale)
"""
CHANNEL_RECONCILIATION_SQL = WITH_TOTALS + """,
channels AS (SELECT DISTINCT channel FROM numbered),
sums AS (
    SELECT channel, 'total_by_order' AS summary, sum(quantity) AS quantity, sum(total) AS total
        FROM order_totals GROUP BY channel
    UNION ALL SELECT channel, 'order_by_date', sum(quantity), sum(total) FROM daily GROUP BY channel
    UNION ALL SELECT channel, 'order_by_month', sum(quantity), sum(total) FROM monthly GROUP BY channel
    UNION ALL SELECT channel, 'total_by_product', sum(quantity), sum(total) FROM product_totals GROUP BY channel
    UNION ALL SELECT channel, 'total_by_customer', sum(quantity), sum(total) FROM customer_totals GROUP BY channel
    UNION ALL SELECT channel, 'total_by_store', sum(quantity), sum(total) FROM store_totals GROUP BY channel
),
names AS (
    SELECT unnest(['total_by_order', 'order_by_date', 'order_by_month', 'total_by_product',
                   'total_by_customer', 'total_by_store']) AS summary
)
SELECT c.channel, n.summary, CAST(coalesce(s.quantity, 0) AS BIGINT) AS quantity,
    CAST(coalesce(s.total, 0) AS DECIMAL(18,2)) AS total
FROM channels c CROSS JOIN names n
LEFT JOIN sums s ON s.channel = c.channel AND s.summary = n.summary
"""

_LINE_INT_COLUMNS = ["transaction_id", "store_id", "staff_id", "customer_id", "product_id",
                     "quantity_sold"]
_LINE_COLUMNS = ["transaction_id", "transaction_date", "transaction_time", "store_id",
                 "staff_id", "customer_id", "product_id", "quantity_sold", "unit_price",
                 "promo_item_yn", "export_file", "exported_at"]
_PRODUCT_COLUMNS = ["product_id", "product_group", "product_category", "product_type",
                    "product", "product_description", "unit_of_measure", "current_cost",
                    "current_wholesale_price", "current_retail_price", "tax_exempt_yn",
                    "promo_yn", "new_product_yn"]

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count({c}) AS BIGINT) AS count,
        CAST(count(*) - count({c}) AS BIGINT) AS null_count, avg({c}) AS mean,
        stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
        quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median,
        quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM pos_line"""
    for c in _LINE_INT_COLUMNS
)
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM pos_line"""
    for c in _LINE_COLUMNS
)
DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)
        AS BIGINT) AS "distinct" FROM pos_line"""
    for c in _LINE_COLUMNS
)
DISTINCT_VALUES_SQL = " UNION ".join(
    f"""SELECT '{c}' AS "column", CAST({c} AS VARCHAR) AS value FROM pos_product"""
    for c in _PRODUCT_COLUMNS
)
DUPLICATE_ROW_COUNT_SQL = """
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicated_rows
FROM (SELECT count(*) AS n FROM pos_line GROUP BY ALL_COLUMNS HAVING count(*) > 1) g
""".replace("ALL_COLUMNS", ", ".join(_LINE_COLUMNS))


def _orphans(name: str, src: str, col: str, dst: str, key: str) -> str:
    return f"""SELECT '{name}' AS relation, CAST(count(*) AS BIGINT) AS refs,
        CAST(count(*) FILTER (WHERE {col} NOT IN (SELECT {key} FROM {dst} WHERE {key} IS NOT NULL))
            AS BIGINT) AS orphans,
        CAST(count(DISTINCT {col}) FILTER (WHERE {col} NOT IN
            (SELECT {key} FROM {dst} WHERE {key} IS NOT NULL)) AS BIGINT) AS orphan_values
    FROM {src} WHERE {col} IS NOT NULL"""


ORPHAN_KEY_COUNTS_SQL = " UNION ALL ".join(
    [
        _orphans("pos_line.store_id", "pos_line", "store_id", "pos_store", "store_id"),
        _orphans("pos_line.staff_id", "pos_line", "staff_id", "pos_employee", "staff_id"),
        _orphans("pos_line.customer_id", "pos_line", "customer_id", "pos_customer", "customer_id"),
        _orphans("pos_line.product_id", "pos_line", "product_id", "pos_product", "product_id"),
        _orphans("pos_customer.home_store", "pos_customer", "home_store", "pos_store", "store_id"),
        _orphans("pos_store.manager", "pos_store", "manager", "pos_employee", "staff_id"),
    ]
)

# Streaming ingest: every cleaned sale once, with the earliest export time of its raw lines.
STREAM_SALES_INGEST_SQL = WITH_ALL + """
SELECT transaction_id AS id, customer_id, is_promo, price, product_id, quantity_sold AS quantity,
    staff_id, store_id, time, min(exported_at) AS exported_at
FROM converted
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
  AND transaction_time IS NOT NULL AND store_id IS NOT NULL AND staff_id IS NOT NULL
  AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity_sold IS NOT NULL
  AND price IS NOT NULL AND is_promo IS NOT NULL AND time IS NOT NULL
GROUP BY transaction_id, transaction_date, transaction_time, store_id, staff_id, customer_id,
    product_id, quantity_sold, price, is_promo, time
"""

RAW_SALES_VALIDATION_SQL = WITH_ALL + """,
judged AS (
    SELECT export_file, exported_at,
        CASE WHEN transaction_id IS NULL OR transaction_date IS NULL OR transaction_time IS NULL
                  OR store_id IS NULL OR staff_id IS NULL OR customer_id IS NULL
                  OR product_id IS NULL OR quantity_sold IS NULL OR unit_price IS NULL
                  OR promo_item_yn IS NULL THEN 'null_field'
             WHEN promo_item_yn NOT IN ('Y', 'N') THEN 'bad_flag' END AS pre,
        transaction_id, transaction_date, transaction_time, store_id, staff_id, customer_id,
        product_id, quantity_sold, price, is_promo
    FROM converted
),
ranked AS (
    SELECT export_file, pre,
        CASE WHEN pre IS NULL THEN row_number() OVER (
            PARTITION BY pre, transaction_id, transaction_date, transaction_time, store_id,
                staff_id, customer_id, product_id, quantity_sold, price, is_promo
            ORDER BY exported_at, export_file) END AS k
    FROM judged
)
SELECT export_file,
    coalesce(pre, CASE WHEN k = 1 THEN 'ok' ELSE 'duplicate' END) AS reason,
    CAST(count(*) AS BIGINT) AS lines
FROM ranked GROUP BY 1, 2
"""

MONTHLY_NEW_RETURNING_SQL = WITH_ALL + """,
per_month AS (
    SELECT customer_id, CAST(date_trunc('month', time) AS DATE) AS month,
        sum(quantity * price) AS revenue
    FROM channel_lines WHERE channel = 'B2C' GROUP BY 1, 2
),
firsts AS (SELECT customer_id, min(month) AS first FROM per_month GROUP BY 1)
SELECT p.month, CASE WHEN p.month = f.first THEN 'new' ELSE 'returning' END AS buyer,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(round(sum(p.revenue), 2) AS DECIMAL(18,2)) AS revenue
FROM per_month p JOIN firsts f ON p.customer_id = f.customer_id
GROUP BY 1, 2
"""
STORE_BASKET_STATS_SQL = WITH_ALL + """,
orders AS (
    SELECT channel, store_id, time, count(*) AS lines, sum(quantity) AS quantity,
        CAST(round(sum(quantity * price), 2) AS DECIMAL(18,2)) AS total
    FROM channel_lines GROUP BY channel, time, id, store_id, staff_id, customer_id
),
per_store AS (
    SELECT channel, store_id, CAST(date_trunc('month', time) AS DATE) AS month,
        CAST(count(*) AS BIGINT) AS orders, CAST(sum(lines) AS BIGINT) AS lines,
        CAST(sum(quantity) AS BIGINT) AS quantity,
        CAST(round(sum(total), 2) AS DECIMAL(18,2)) AS revenue
    FROM orders GROUP BY 1, 2, 3
)
SELECT channel, store_id, month, orders, lines, quantity, revenue,
    round(CAST(revenue AS DOUBLE) / orders, 6) AS avg_basket,
    round(lines / orders, 6) AS avg_lines
FROM per_store
"""


def _count_rows(named: list[tuple[str, str]]) -> str:
    """One row per (output, rows): the row count of each named statement."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS output, CAST(count(*) AS BIGINT) AS rows FROM ({body}) t"
        for name, body in named
    )


_CHANNEL_TABLES = [
    ("sales", "SELECT * FROM numbered WHERE channel = '{c}'"),
    ("total_by_order", "SELECT * FROM order_totals WHERE channel = '{c}'"),
    ("order_by_date", "SELECT * FROM daily WHERE channel = '{c}'"),
    ("order_by_month", "SELECT * FROM monthly WHERE channel = '{c}'"),
    ("total_by_product", "SELECT * FROM product_totals WHERE channel = '{c}'"),
    ("total_by_customer", "SELECT * FROM customer_totals WHERE channel = '{c}'"),
    ("total_by_store", "SELECT * FROM store_totals WHERE channel = '{c}'"),
]

RETAIL_CLEAN_RUN_SQL = WITH_TOTALS + _count_rows(
    [
        ("customer", "SELECT * FROM customer_dim"),
        ("store", "SELECT * FROM store_dim"),
        ("employee", "SELECT * FROM employee_dim"),
        ("product", "SELECT * FROM product_dim"),
        ("non_retail", "SELECT DISTINCT customer_id FROM numbered WHERE channel = 'B2B'"),
        ("customer_per_store", CUSTOMER_PER_STORE_SQL.replace(WITH_ALL, "")),
        ("rfm", "SELECT * FROM rfm"),
    ]
    + [
        (f"{prefix}_{name}", body.format(c=channel))
        for prefix, channel in (("b2c", "B2C"), ("b2b", "B2B"))
        for name, body in _CHANNEL_TABLES
    ]
)
RFM_SEGMENT_RUN_SQL = WITH_RFM + _count_rows(
    [
        ("segment", "SELECT * FROM segments"),
        ("segment_count", "SELECT DISTINCT segment FROM segments"),
    ]
)
SALES_EXPORT_INGEST_SQL = WITH_ALL + """
SELECT channel, CAST(year(time) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS lines,
    CAST(count(DISTINCT id) AS BIGINT) AS orders
FROM numbered GROUP BY 1, 2
"""
CHART_DATA_RUN_SQL = _count_rows(
    [
        ("store_share", STORE_SHARE_SQL),
        ("store_centroid", STORE_CENTROID_SQL),
        ("store_markers", STORE_MARKERS_SQL),
        ("sales_trend", SALES_TREND_SQL),
        ("customer_histogram", CUSTOMER_HISTOGRAM_SQL),
        ("product_histogram", PRODUCT_HISTOGRAM_SQL),
        ("box_stats", BOX_STATS_SQL),
        ("gender_share", GENDER_SHARE_SQL),
        ("sales_by_age_gender", SALES_BY_AGE_GENDER_SQL),
        ("age_density_by_gender", AGE_DENSITY_BY_GENDER_SQL),
        ("product_mix", PRODUCT_MIX_SQL),
        ("sales_by_group_category", SALES_BY_GROUP_CATEGORY_SQL),
        ("sales_by_cost_bin", SALES_BY_COST_BIN_SQL),
        ("segment_share", SEGMENT_SHARE_SQL),
        ("rfm_points", RFM_POINTS_SQL),
        ("segment_box_stats", SEGMENT_BOX_STATS_SQL),
    ]
)
STAFF_BASKET_STATS_SQL = WITH_ALL + """,
orders AS (
    SELECT channel, staff_id, time, count(*) AS lines, sum(quantity) AS quantity,
        CAST(round(sum(quantity * price), 2) AS DECIMAL(18,2)) AS total
    FROM channel_lines GROUP BY channel, time, id, store_id, staff_id, customer_id
),
per_staff AS (
    SELECT channel, staff_id, CAST(date_trunc('month', time) AS DATE) AS month,
        CAST(count(*) AS BIGINT) AS orders, CAST(sum(lines) AS BIGINT) AS lines,
        CAST(sum(quantity) AS BIGINT) AS quantity,
        CAST(round(sum(total), 2) AS DECIMAL(18,2)) AS revenue
    FROM orders GROUP BY 1, 2, 3
)
SELECT channel, staff_id, month, orders, lines, quantity, revenue,
    round(CAST(revenue AS DOUBLE) / orders, 6) AS avg_basket,
    round(lines / orders, 6) AS avg_lines
FROM per_staff
"""

PRICE_BEFORE_SALE_SQL = WITH_ALL + """, regular AS (
    SELECT product_id, store_id, time, max(price) AS regular_price
    FROM clean_sales WHERE NOT is_promo GROUP BY product_id, store_id, time
), judged AS (
    SELECT s.*, r.regular_price
    FROM clean_sales s ASOF LEFT JOIN regular r
      ON s.product_id = r.product_id AND s.store_id = r.store_id AND s.time > r.time
)
SELECT product_id,
    CASE WHEN regular_price IS NULL THEN 'none' WHEN price < regular_price THEN 'lower'
         WHEN price = regular_price THEN 'same' ELSE 'higher' END AS change,
    count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(round(sum(quantity * price), 2) AS DECIMAL(18,2)) AS total,
    CAST(round(sum(quantity * regular_price), 2) AS DECIMAL(18,2)) AS regular_total
FROM judged GROUP BY ALL
"""
SALES_CUBE_SQL = WITH_ALL + """, placed AS (
    SELECT s.store_id, c.category, CAST(date_trunc('month', s.time) AS DATE) AS month, s.quantity, s.price, s.customer_id
    FROM clean_sales s LEFT JOIN (SELECT id, min(category) AS category FROM product_dim GROUP BY id) c ON s.product_id = c.id
)
SELECT CASE grouping(store_id, category, month)
        WHEN 0 THEN 'store_id,category,month' WHEN 1 THEN 'store_id,category' WHEN 2 THEN 'store_id,month' WHEN 3 THEN 'store_id'
        WHEN 4 THEN 'category,month' WHEN 5 THEN 'category' WHEN 6 THEN 'month' ELSE 'all' END AS selection,
    store_id, category, month, CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(round(sum(quantity * price), 2) AS DECIMAL(18,2)) AS total, count(DISTINCT customer_id) AS customers
FROM placed GROUP BY CUBE (store_id, category, month)
"""
STORE_BUSY_HOURS_SQL = WITH_ALL + """, receipts AS (
    SELECT DISTINCT time, id, store_id, staff_id, customer_id FROM clean_sales
), period AS (
    SELECT store_id, unnest(generate_series(min(CAST(time AS DATE)), max(CAST(time AS DATE)), INTERVAL 1 DAY)) AS day
    FROM clean_sales GROUP BY store_id
), dates AS (
    SELECT store_id, isodow(day) AS weekday, count(*) AS days FROM period GROUP BY ALL
), hourly AS (
    SELECT store_id, CAST(time AS DATE) AS day, hour(time) AS hour, count(*) AS orders FROM receipts GROUP BY ALL
)
SELECT h.store_id, CAST(isodow(h.day) AS INTEGER) AS weekday, CAST(h.hour AS INTEGER) AS hour,
    CAST(sum(h.orders) AS BIGINT) AS orders, d.days, CAST(sum(h.orders) AS DOUBLE) / d.days AS mean_orders, max(h.orders) AS most_orders
FROM hourly h JOIN dates d ON h.store_id = d.store_id AND isodow(h.day) = d.weekday
GROUP BY h.store_id, isodow(h.day), h.hour, d.days
"""
TILL_FORMATS_SQL = """
SELECT store_id, "column", format, separators, count(*) AS lines
FROM (
    SELECT store_id, 'transaction_time' AS "column",
        CASE length(transaction_time) - length(replace(transaction_time, ':', '')) WHEN 1 THEN 'H:mm' ELSE 'H:mm:ss' END AS format,
        length(transaction_time) - length(replace(transaction_time, ':', '')) AS separators
    FROM pos_line WHERE transaction_time IS NOT NULL
    UNION ALL
    SELECT store_id, 'unit_price',
        CASE WHEN contains(unit_price, ',') THEN 'decimal comma' WHEN contains(unit_price, '.') THEN 'decimal point' ELSE 'whole' END,
        CASE WHEN contains(unit_price, ',') OR contains(unit_price, '.') THEN 1 ELSE 0 END
    FROM pos_line WHERE unit_price IS NOT NULL
)
GROUP BY ALL
"""
SILENT_STORES_SQL = """
WITH signs AS (
    SELECT DISTINCT store_id, exported_at FROM pos_line WHERE store_id IS NOT NULL
), following AS (
    SELECT store_id, exported_at AS last_seen, lead(exported_at) OVER (PARTITION BY store_id ORDER BY exported_at) AS resumed_at
    FROM signs
)
SELECT store_id, last_seen, resumed_at FROM following
WHERE coalesce(resumed_at, (SELECT max(exported_at) FROM pos_line)) > last_seen + INTERVAL 36 HOUR
"""
SHARED_BUYERS_SQL = WITH_ALL + """,
buyers AS (
    SELECT DISTINCT CAST(date_trunc('quarter', time) AS DATE) AS quarter, store_id, customer_id FROM clean_sales
), stores AS (
    SELECT quarter, store_id, count(*) AS n FROM buyers GROUP BY ALL
), shared AS (
    SELECT a.quarter, a.store_id, b.store_id AS other_store_id, count(*) AS n
    FROM buyers a JOIN buyers b USING (quarter, customer_id) WHERE a.store_id < b.store_id GROUP BY ALL
)
SELECT a.quarter, a.store_id, b.store_id AS other_store_id,
    a.n + b.n - coalesce(s.n, 0) AS buyers_either, coalesce(s.n, 0) AS buyers_both
FROM stores a JOIN stores b ON a.quarter = b.quarter AND a.store_id < b.store_id
LEFT JOIN shared s ON s.quarter = a.quarter AND s.store_id = a.store_id AND s.other_store_id = b.store_id
"""
MONTH_CLOSE_SQL = "WITH accepted AS (" + STREAM_SALES_INGEST_SQL + """),
months AS (
    SELECT *, CAST(date_trunc('month', time) AS DATE) AS sale_month,
        CAST(date_trunc('month', exported_at AT TIME ZONE 'UTC' - INTERVAL 24 HOUR) AS DATE) AS open_month
    FROM accepted
)
SELECT greatest(sale_month, open_month) AS booked_month, sale_month, store_id, count(*) AS lines,
    CAST(sum(quantity) AS BIGINT) AS quantity, CAST(round(sum(quantity * price), 2) AS DECIMAL(18, 2)) AS total
FROM months GROUP BY ALL
"""
PURCHASE_SEQUENCES_SQL = WITH_ALL + """, first AS (
    SELECT s.customer_id, c.category, min(s.time) AS time
    FROM channel_lines s JOIN (SELECT id, min(category) AS category FROM product_dim GROUP BY id) c ON s.product_id = c.id
    WHERE s.channel = 'B2C' GROUP BY ALL
), gone AS (
    SELECT category AS path, NULL AS before, 1 AS length FROM first
    UNION ALL
    SELECT a.category || ' > ' || b.category, a.category, 2
    FROM first a JOIN first b ON a.customer_id = b.customer_id AND a.time < b.time
    UNION ALL
    SELECT a.category || ' > ' || b.category || ' > ' || c.category, a.category || ' > ' || b.category, 3
    FROM first a JOIN first b ON a.customer_id = b.customer_id AND a.time < b.time
    JOIN first c ON b.customer_id = c.customer_id AND b.time < c.time
), counted AS (
    SELECT path, before, length, count(*) AS customers FROM gone GROUP BY ALL
), total AS (
    SELECT count(DISTINCT customer_id) AS customers FROM first
)
SELECT p.path, p.length, p.customers, p.customers / t.customers AS support, p.customers / coalesce(b.customers, t.customers) AS continued
FROM counted p CROSS JOIN total t LEFT JOIN counted b ON p.before = b.path
WHERE p.customers >= 2 AND p.customers / t.customers >= 0.05
"""
