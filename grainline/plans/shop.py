"""Shop jobs: revenue at the right grain, anti- and semi-joins, the category
tree, typed orders and price drift.

Revenue is always taken from the order lines at the billed price, over orders
of every status, with exact repeated rows counted once. Line data is
deduplicated with copies collapsing map-side and spread by all columns, then
aggregated to order grain with map-side combining, so whole lines cross the
network once and no order or product, however large, meets in one task
unreduced; only one row per order meets the order headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.dates import month_start, strict_date
from grainline.functions.money import MONEY, line_amount, money, money_sum, rounded_money_sum
from grainline.operators.dedup import distinct_rows
from grainline.operators.hierarchy import resolve_paths
from grainline.operators.numbering import number_rows
from grainline.operators.skew import hot_keys, skew_join
from grainline.plans.sqltext import MONEY as SQL_MONEY
from grainline.plans.sqltext import date_sql
from grainline.session import shared_dir
from grainline.sources.tables import read_table



# --- building blocks -------------------------------------------------------

def lines_per_order(items: DataFrame) -> DataFrame:
    """Distinct order lines at order grain: (order_id, n_lines, amount).

    Copies collapse and an order with a very large number of lines is
    combined map-side before its rows meet.
    """
    return (distinct_rows(items).groupBy("order_id")
            .agg(F.count("*").alias("n_lines"), F.sum(line_amount()).alias("amount")))


def order_heads(orders: DataFrame, *columns: str) -> DataFrame:
    """Distinct orders projected on ``order_id`` and ``columns``."""
    return distinct_rows(orders.select("order_id", *columns), ["order_id"])


def lines_per_product(items: DataFrame) -> DataFrame:
    """Distinct order lines at product grain, combined map-side so a hot
    product never lands whole in one task."""
    return (distinct_rows(items).groupBy("product_id")
            .agg(F.count("*").alias("n_lines"),
                 F.sum("quantity").cast("long").alias("quantity_sold"),
                 F.sum(line_amount()).alias("amount")))


def totals_per_order(orders: DataFrame, items: DataFrame) -> DataFrame:
    return (lines_per_order(items).join(order_heads(orders, "customer_id"), "order_id")
            .select("order_id", "customer_id", "n_lines",
                    money(F.round("amount", 2)).alias("order_total")))


def revenue_per_customer(orders: DataFrame, items: DataFrame) -> DataFrame:
    return (lines_per_order(items).join(order_heads(orders, "customer_id"), "order_id")
            .groupBy("customer_id").agg(rounded_money_sum(F.col("amount")).alias("revenue")))


def category_roots(categories: DataFrame) -> DataFrame:
    """(category_id, root_id, root_name, depth, path) for every category."""
    paths = resolve_paths(categories, "category_id", "parent_category_id", "category_name")
    names = categories.select(F.col("category_id").alias("root_id"),
                              F.col("category_name").alias("root_name"))
    return paths.join(names, "root_id", "left")


# --- jobs ------------------------------------------------------------------

def order_line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact amount of every distinct order line: quantity times billed price."""
    items = read_table(spark, source_dir, "order_items")
    return distinct_rows(items).select(
        "order_item_id", "order_id", "product_id", money(line_amount()).alias("line_amount"))


ORDER_LINE_AMOUNTS_SQL = f"""
SELECT order_item_id, order_id, product_id,
       CAST(quantity * unit_price AS {SQL_MONEY}) AS line_amount
FROM (SELECT DISTINCT * FROM order_items)
"""


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order that has lines, with its line count and billed total."""
    return totals_per_order(read_table(spark, source_dir, "shop_orders"),
                            read_table(spark, source_dir, "order_items"))


ORDER_TOTALS_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM order_items),
     o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders)
SELECT o.order_id, o.customer_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(round(sum(i.quantity * i.unit_price), 2) AS {SQL_MONEY}) AS order_total
FROM i JOIN o ON i.order_id = o.order_id
GROUP BY o.order_id, o.customer_id
"""


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed revenue per customer id of orders with lines, every status."""
    return revenue_per_customer(read_table(spark, source_dir, "shop_orders"),
                                read_table(spark, source_dir, "order_items"))


CUSTOMER_REVENUE_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM order_items),
     o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders)
SELECT o.customer_id, CAST(round(sum(i.quantity * i.unit_price), 2) AS {SQL_MONEY}) AS revenue
FROM i JOIN o ON i.order_id = o.order_id
GROUP BY o.customer_id
"""


def customer_revenue_all(spark: SparkSession, source_dir: str, fill=None) -> DataFrame:
    """Revenue of every known customer; those without lines get ``fill``."""
    customers = read_table(spark, source_dir, "customers").select("customer_id").distinct()
    revenue = customer_revenue(spark, source_dir)
    out = customers.join(revenue, "customer_id", "left")
    if fill is not None:
        out = out.withColumn("revenue", F.coalesce("revenue", money(F.lit(fill))))
    return out.select("customer_id", "revenue")


CUSTOMER_REVENUE_ALL_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id FROM customers),
     r AS ({CUSTOMER_REVENUE_SQL})
SELECT c.customer_id, r.revenue FROM c LEFT JOIN r ON c.customer_id = r.customer_id
"""


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grand total of billed revenue from the distinct order lines."""
    items = read_table(spark, source_dir, "order_items")
    return distinct_rows(items).agg(
        F.count("*").alias("n_lines"), rounded_money_sum(line_amount()).alias("total_revenue"))


TOTAL_REVENUE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_lines,
       CAST(round(sum(quantity * unit_price), 2) AS {SQL_MONEY}) AS total_revenue
FROM (SELECT DISTINCT * FROM order_items)
"""

FANOUT_NOTES = {
    "parent_rows": "rows of the parent table, the grain to return to",
    "joined_rows": "rows after joining each parent to its children: one per child, so sums over it count parents many times",
    "distinct_joined_parents": "distinct parents left after the join; parents without children are missing",
}


def fanout_audit(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """parent_rows, joined_rows and distinct_joined_parents as labelled rows.

    Both sides are counted per key first, so the audit shuffles one small row
    per key and partition, never the joined rows.
    """
    from grainline.operators.measures import readings
    p = parent.groupBy(key).agg(F.count("*").alias("a"))
    c = child.groupBy(key).agg(F.count("*").alias("b"))
    row = p.join(c, key, "left").agg(
        F.coalesce(F.sum("a"), F.lit(0)).alias("parent_rows"),
        F.coalesce(F.sum(F.col("a") * F.col("b")), F.lit(0)).alias("joined_rows"),
        F.count("b").alias("distinct_joined_parents"))
    return readings(row, [(m, m) for m in FANOUT_NOTES], "bigint", FANOUT_NOTES)


def shop_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders alone, orders joined to lines, distinct orders after the join."""
    return fanout_audit(read_table(spark, source_dir, "shop_orders"),
                        read_table(spark, source_dir, "order_items"), "order_id")


def fanout_sql(parent: str, child: str, key: str) -> str:
    notes = {m: "'" + n.replace("'", "''") + "'" for m, n in FANOUT_NOTES.items()}
    return f"""
SELECT 'parent_rows' AS measure, CAST((SELECT count(*) FROM {parent}) AS BIGINT) AS value,
       {notes['parent_rows']} AS reading
UNION ALL
SELECT 'joined_rows', CAST((SELECT count(*) FROM {parent} p JOIN {child} c ON p.{key} = c.{key}) AS BIGINT),
       {notes['joined_rows']}
UNION ALL
SELECT 'distinct_joined_parents',
       CAST((SELECT count(DISTINCT p.{key}) FROM {parent} p JOIN {child} c ON p.{key} = c.{key}) AS BIGINT),
       {notes['distinct_joined_parents']}
"""


SHOP_FANOUT_AUDIT_SQL = fanout_sql("shop_orders", "order_items", "order_id")


def price_drift_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines billed off the current catalogue price, with the money
    the difference makes."""
    raw = read_table(spark, source_dir, "order_items")
    items = distinct_rows(raw).where(F.col("unit_price").isNotNull())
    products = read_table(spark, source_dir, "products").select(
        "product_id", F.col("unit_price").alias("catalogue_price"))
    joined = skew_join(items, products, "product_id", hot=hot_keys(raw, "product_id"))
    return joined.where(F.col("unit_price") != F.col("catalogue_price")).select(
        "order_item_id", "order_id", "product_id", "quantity",
        F.col("unit_price").alias("billed_price"), "catalogue_price",
        money(F.col("quantity") * (F.col("unit_price") - F.col("catalogue_price"))).alias("drift"))


PRICE_DRIFT_LINES_SQL = f"""
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity,
       i.unit_price AS billed_price, p.unit_price AS catalogue_price,
       CAST(i.quantity * (i.unit_price - p.unit_price) AS {SQL_MONEY}) AS drift
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
WHERE i.unit_price IS NOT NULL AND i.unit_price <> p.unit_price
"""


def catalogue_revenue_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed total against the total at today's catalogue prices.

    Lines are first combined per (product, billed price), so the join to the
    catalogue carries one row per price point, whatever the product's volume.
    """
    items = distinct_rows(read_table(spark, source_dir, "order_items")).where(
        F.col("unit_price").isNotNull())
    points = items.groupBy("product_id", "unit_price").agg(
        F.count("*").alias("n"), F.sum("quantity").alias("q"))
    products = read_table(spark, source_dir, "products").select(
        "product_id", F.col("unit_price").alias("catalogue_price"))
    joined = points.join(products, "product_id")
    billed = money_sum(F.col("q") * F.col("unit_price"))
    catalogue = money_sum(F.col("q") * F.col("catalogue_price"))
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("unit_price") != F.col("catalogue_price"), F.col("n"))),
                   F.lit(0)).cast("long").alias("n_off_catalogue"),
        billed.alias("billed_total"), catalogue.alias("catalogue_total"),
        money(billed - catalogue).alias("difference"))


CATALOGUE_REVENUE_ERROR_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE i.unit_price <> p.unit_price) AS BIGINT) AS n_off_catalogue,
       CAST(sum(i.quantity * i.unit_price) AS {SQL_MONEY}) AS billed_total,
       CAST(sum(i.quantity * p.unit_price) AS {SQL_MONEY}) AS catalogue_total,
       CAST(sum(i.quantity * i.unit_price) - sum(i.quantity * p.unit_price) AS {SQL_MONEY}) AS difference
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
WHERE i.unit_price IS NOT NULL
"""


def category_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category with its parent's name; roots and dangling parents get null."""
    categories = read_table(spark, source_dir, "categories")
    parents = categories.select(F.col("category_id").alias("parent_category_id"),
                                F.col("category_name").alias("parent_name"))
    return categories.join(parents, "parent_category_id", "left").select(
        "category_id", "category_name", "parent_category_id", "parent_name")


CATEGORY_PARENTS_SQL = """
SELECT c.category_id, c.category_name, c.parent_category_id, p.category_name AS parent_name
FROM categories c LEFT JOIN categories p ON c.parent_category_id = p.category_id
"""


def category_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root, depth and full name path of every category, to any depth."""
    categories = read_table(spark, source_dir, "categories")
    return resolve_paths(categories, "category_id", "parent_category_id", "category_name")


CATEGORY_PATHS_SQL = """
WITH RECURSIVE walk(category_id, cur, parent, path, depth, seen) AS (
    SELECT category_id, category_id, parent_category_id, category_name, 1, [category_id]
    FROM categories
    UNION ALL
    SELECT w.category_id, p.category_id, p.parent_category_id,
           p.category_name || ' > ' || w.path, w.depth + 1, list_append(w.seen, p.category_id)
    FROM walk w JOIN categories p ON w.parent = p.category_id
    WHERE NOT list_contains(w.seen, p.category_id)
)
SELECT c.category_id, r.cur AS root_id, CAST(r.depth AS INTEGER) AS depth, r.path
FROM categories c LEFT JOIN walk r ON r.category_id = c.category_id AND r.parent IS NULL
"""


def revenue_by_root_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed revenue rolled up to the root of each product's category."""
    items = read_table(spark, source_dir, "order_items")
    products = read_table(spark, source_dir, "products").select("product_id", "category_id")
    roots = category_roots(read_table(spark, source_dir, "categories")).select(
        "category_id", "root_id", "root_name")
    per_product = lines_per_product(items).join(products, "product_id")
    return (per_product.join(roots, "category_id", "left")
            .groupBy("root_id", "root_name")
            .agg(F.sum("n_lines").cast("long").alias("n_lines"),
                 money_sum(F.col("amount")).alias("revenue"))
            .select("root_id", "root_name", "n_lines", "revenue"))


REVENUE_BY_ROOT_CATEGORY_SQL = f"""
WITH paths AS ({CATEGORY_PATHS_SQL}),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT paths.root_id, r.category_name AS root_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(i.quantity * i.unit_price) AS {SQL_MONEY}) AS revenue
FROM i JOIN products p ON i.product_id = p.product_id
LEFT JOIN paths ON paths.category_id = p.category_id
LEFT JOIN categories r ON r.category_id = paths.root_id
GROUP BY paths.root_id, r.category_name
"""


def products_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue ranked by product name in byte order, ties by id."""
    products = read_table(spark, source_dir, "products").select("product_id", "product_name")
    return number_rows(products, [F.col("product_name").asc(), F.col("product_id").asc()],
                       out="name_rank")


PRODUCTS_BY_NAME_SQL = """
SELECT product_id, product_name,
       CAST(row_number() OVER (ORDER BY product_name, product_id) AS BIGINT) AS name_rank
FROM products
"""


def products_never_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue products that no order line mentions."""
    products = read_table(spark, source_dir, "products")
    sold = read_table(spark, source_dir, "order_items").select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "is_active")


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, product_name, is_active FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
"""


def active_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products currently on sale (flag equal to one)."""
    return read_table(spark, source_dir, "products").where(F.col("is_active") == 1).select(
        "product_id", "product_name", "category_id", "unit_price")


ACTIVE_PRODUCTS_SQL = """
SELECT product_id, product_name, category_id, unit_price FROM products WHERE is_active = 1
"""


def inactive_products_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdrawn products that appear in past orders, with what they sold."""
    products = read_table(spark, source_dir, "products").where(F.col("is_active") == 0)
    per_product = lines_per_product(read_table(spark, source_dir, "order_items"))
    return per_product.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "n_lines", "quantity_sold",
        money(F.col("amount")).alias("revenue"))


INACTIVE_PRODUCTS_SOLD_SQL = f"""
SELECT p.product_id, p.product_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(i.quantity) AS BIGINT) AS quantity_sold,
       CAST(sum(i.quantity * i.unit_price) AS {SQL_MONEY}) AS revenue
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
WHERE p.is_active = 0
GROUP BY p.product_id, p.product_name
"""


def typed_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_date", strict_date("order_date"))


def orders_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with its text date read strictly as a date."""
    return typed_orders(read_table(spark, source_dir, "shop_orders"))


ORDERS_TYPED_SQL = f"""
SELECT order_id, customer_id, {date_sql('order_date')} AS order_date, status, channel
FROM shop_orders
"""


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that no order line points at."""
    orders = read_table(spark, source_dir, "shop_orders").select(
        "order_id", "customer_id", "order_date", "status").distinct()
    with_lines = read_table(spark, source_dir, "order_items").select("order_id").distinct()
    return orders.join(with_lines, "order_id", "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT order_id, customer_id, order_date, status FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known customers with no order at all."""
    customers = read_table(spark, source_dir, "customers").select("customer_id").distinct()
    buyers = read_table(spark, source_dir, "shop_orders").select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT customer_id FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def customers_with_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known customers with at least one order."""
    customers = read_table(spark, source_dir, "customers").select("customer_id").distinct()
    buyers = read_table(spark, source_dir, "shop_orders").select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_semi")


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT DISTINCT customer_id FROM customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def days_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from sign-up to first order for customers with a dated order."""
    customers = read_table(spark, source_dir, "customers")
    orders = read_table(spark, source_dir, "shop_orders")
    signup = customers.groupBy("customer_id").agg(
        F.min(strict_date("signup_date")).alias("signup_date"))
    first = (orders.select("customer_id", strict_date("order_date").alias("d"))
             .where(F.col("d").isNotNull())
             .groupBy("customer_id").agg(F.min("d").alias("first_order_date")))
    return signup.join(first, "customer_id").select(
        "customer_id", "signup_date", "first_order_date",
        F.datediff("first_order_date", "signup_date").cast("int").alias("days"))


DAYS_TO_FIRST_ORDER_SQL = f"""
WITH s AS (SELECT customer_id, min({date_sql('signup_date')}) AS signup_date
           FROM customers GROUP BY customer_id),
     f AS (SELECT customer_id, min({date_sql('order_date')}) AS first_order_date
           FROM shop_orders WHERE {date_sql('order_date')} IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, s.signup_date, f.first_order_date,
       CAST(f.first_order_date - s.signup_date AS INTEGER) AS days
FROM s JOIN f ON s.customer_id = f.customer_id
"""


def revenue_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines and billed revenue per order status as written."""
    heads = order_heads(read_table(spark, source_dir, "shop_orders"), "status")
    lines = lines_per_order(read_table(spark, source_dir, "order_items"))
    return (heads.join(lines, "order_id", "left").groupBy("status")
            .agg(F.count("*").alias("n_orders"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
                 money_sum(F.col("amount")).alias("revenue")))


REVENUE_BY_STATUS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, status FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT o.status, CAST(count(DISTINCT o.order_id) AS BIGINT) AS n_orders,
       CAST(count(i.order_id) AS BIGINT) AS n_lines,
       CAST(sum(i.quantity * i.unit_price) AS {SQL_MONEY}) AS revenue
FROM o LEFT JOIN i ON i.order_id = o.order_id
GROUP BY o.status
"""


def monthly_revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed revenue per calendar month of the order date and channel."""
    heads = order_heads(read_table(spark, source_dir, "shop_orders"), "order_date", "channel")
    lines = lines_per_order(read_table(spark, source_dir, "order_items"))
    return (heads.join(lines, "order_id")
            .groupBy(month_start(strict_date("order_date")).alias("month"), "channel")
            .agg(F.count("*").alias("n_orders"), money_sum(F.col("amount")).alias("revenue")))


MONTHLY_REVENUE_BY_CHANNEL_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_date, channel FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(date_trunc('month', {date_sql('o.order_date')}) AS DATE) AS month, o.channel,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS n_orders,
       CAST(sum(i.quantity * i.unit_price) AS {SQL_MONEY}) AS revenue
FROM o JOIN i ON i.order_id = o.order_id
GROUP BY 1, 2
"""


def top_customers_page(spark: SparkSession, source_dir: str, n: int = 10,
                       offset: int = 0) -> DataFrame:
    """Ranks offset+1 .. offset+n of customers by revenue, nulls last, ties by id."""
    shared_dir(spark)
    revenue = customer_revenue(spark, source_dir).checkpoint()
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()]
    ranked = number_rows(revenue, order, out="rank")
    page = (F.col("rank") > offset) & (F.col("rank") <= offset + n)
    return ranked.where(page).select("rank", "customer_id", "revenue")


TOP_CUSTOMERS_PAGE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS BIGINT) AS rank,
         customer_id, revenue
  FROM ({CUSTOMER_REVENUE_SQL})
) WHERE rank BETWEEN 1 AND 10
"""


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by sign-up month and by month of a later (or earlier) order.

    The cohort is the month of the customer's earliest readable sign-up date;
    an order month counts each customer once, whatever the order's status.
    Orders are reduced to distinct (customer, month) pairs before meeting the
    customers, so a customer who orders very often adds one row per month.
    """
    customers = read_table(spark, source_dir, "customers")
    cohorts = (customers.groupBy("customer_id")
               .agg(month_start(F.min(strict_date("signup_date"))).alias("cohort_month"))
               .where(F.col("cohort_month").isNotNull()))
    active = (read_table(spark, source_dir, "shop_orders")
              .select("customer_id", month_start(strict_date("order_date")).alias("order_month"))
              .where(F.col("order_month").isNotNull()).distinct())
    return (active.join(cohorts, "customer_id")
            .groupBy("cohort_month", "order_month")
            .agg(F.count("*").alias("n_customers"))
            .select("cohort_month", "order_month",
                    F.months_between("order_month", "cohort_month").cast("int").alias("months_since_signup"),
                    "n_customers"))


CUSTOMER_COHORTS_SQL = f"""
WITH c AS (SELECT customer_id, CAST(date_trunc('month', min({date_sql('signup_date')})) AS DATE) AS cohort_month
           FROM customers GROUP BY customer_id),
     a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', {date_sql('order_date')}) AS DATE) AS order_month
           FROM shop_orders)
SELECT c.cohort_month, a.order_month,
       CAST(date_diff('month', c.cohort_month, a.order_month) AS INTEGER) AS months_since_signup,
       CAST(count(*) AS BIGINT) AS n_customers
FROM a JOIN c ON a.customer_id = c.customer_id
WHERE a.order_month IS NOT NULL AND c.cohort_month IS NOT NULL
GROUP BY 1, 2
"""


def first_and_last_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last dated order of each known customer, with its channel.

    Orders whose date does not read are left out; ties on a date go to the
    lower order id for the first order and the higher for the last. One
    partially-combined aggregate per customer, so a customer with very many
    orders never gathers them in one task.
    """
    known = read_table(spark, source_dir, "customers").select("customer_id").distinct()
    orders = (order_heads(read_table(spark, source_dir, "shop_orders"), "customer_id", "order_date", "channel")
              .select("customer_id", "order_id", "channel", strict_date("order_date").alias("d"))
              .where(F.col("d").isNotNull()))
    first = F.min(F.struct("d", "order_id", "channel"))
    last = F.max(F.struct("d", "order_id", "channel"))
    per = orders.groupBy("customer_id").agg(F.count("*").alias("n_dated_orders"),
                                            first.alias("f"), last.alias("l"))
    return per.join(known, "customer_id", "left_semi").select(
        "customer_id", "n_dated_orders",
        F.col("f.d").alias("first_order_date"), F.col("f.order_id").alias("first_order_id"),
        F.col("f.channel").alias("first_channel"),
        F.col("l.d").alias("last_order_date"), F.col("l.order_id").alias("last_order_id"),
        F.col("l.channel").alias("last_channel"))


FIRST_AND_LAST_ORDERS_SQL = f"""
WITH o AS (SELECT customer_id, order_id, channel, {date_sql('order_date')} AS d
           FROM (SELECT DISTINCT order_id, customer_id, order_date, channel FROM shop_orders)
           WHERE {date_sql('order_date')} IS NOT NULL)
SELECT customer_id, n_dated_orders, f.d AS first_order_date, f.order_id AS first_order_id,
       f.channel AS first_channel, l.d AS last_order_date, l.order_id AS last_order_id,
       l.channel AS last_channel
FROM (SELECT customer_id, CAST(count(*) AS BIGINT) AS n_dated_orders,
             min(struct_pack(d := d, order_id := order_id, channel := channel)) AS f,
             max(struct_pack(d := d, order_id := order_id, channel := channel)) AS l
      FROM o WHERE customer_id IN (SELECT customer_id FROM customers)
      GROUP BY customer_id)
"""


def merged_versions(rows: DataFrame, key: str, preferred: dict[str, Column]) -> DataFrame:
    """One row per ``key`` with a delivered value in every column and ``conflicts``, the
    columns that hold several, in their order.

    Of several values those that meet the condition in ``preferred`` go first, then the
    largest, so the choice depends on the values alone and merging again changes nothing."""
    others = [c for c in rows.columns if c != key]

    def best(column: str) -> Column:
        return F.max(F.when(F.col(column).isNotNull(), F.struct(
            F.coalesce(preferred.get(column, F.lit(True)), F.lit(False)), F.col(column).alias("value")))).alias(column)

    differ = [F.when(F.min(c) != F.max(c), F.lit(c)) for c in others]
    merged = rows.groupBy(key).agg(*map(best, others), F.concat_ws(",", *differ).alias("conflicts"))
    return merged.select(key, *[F.col(f"{c}.value").alias(c) for c in others], "conflicts")


def merge_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer once, though sent several times with differing details. Names that
    are not all capitals and sign-up dates that name a day are preferred."""
    return merged_versions(read_table(spark, source_dir, "customers"), "customer_id", {
        "customer_name": F.col("customer_name") != F.upper("customer_name"),
        "signup_date": strict_date("signup_date").isNotNull()})
