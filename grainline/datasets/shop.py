"""The shop: a category tree, customers, a catalogue, orders and order lines."""

from pyspark.sql import types as T

from grainline.model import DATE, Column, DatasetSpec, ForeignKey, TableSpec

ID = T.LongType()

CATEGORIES = TableSpec(
    name="categories",
    grain="one row per product category; a null parent marks a root",
    columns=(
        Column("category_id", ID, comment="category key"),
        Column("category_name", T.StringType(), comment="display name; not unique"),
        Column("parent_category_id", ID, True, "parent category; null for a root"),
    ),
    foreign_keys=(ForeignKey("parent_category_id", "categories", "category_id"),),
)

CUSTOMERS = TableSpec(
    name="customers",
    grain="one row per customer",
    columns=(
        Column("customer_id", ID, comment="customer key"),
        Column("customer_name", T.StringType(), comment="name as entered"),
        Column("email", T.StringType(), True, "contact address; null when unknown"),
        Column("country", T.StringType(), comment="ISO country code"),
        Column("signup_date", T.StringType(), comment="sign-up day as yyyy-MM-dd text"),
    ),
    text_dates={"signup_date": DATE},
)

PRODUCTS = TableSpec(
    name="products",
    grain="one row per catalogue product",
    columns=(
        Column("product_id", ID, comment="product key"),
        Column("product_name", T.StringType(), comment="name as written"),
        Column("category_id", ID, comment="category of the product"),
        Column("unit_price", T.DecimalType(10, 2), comment="current catalogue price"),
        Column("is_active", T.IntegerType(), comment="1 on sale, 0 withdrawn"),
    ),
    foreign_keys=(ForeignKey("category_id", "categories", "category_id"),),
    domains={"is_active": (0, 1)},
)

SHOP_ORDERS = TableSpec(
    name="shop_orders",
    grain="one row per order",
    columns=(
        Column("order_id", ID, comment="order key"),
        Column("customer_id", ID, comment="customer who placed the order"),
        Column("order_date", T.StringType(), comment="order day as yyyy-MM-dd text"),
        Column("status", T.StringType(), comment="paid, shipped, cancelled or pending"),
        Column("channel", T.StringType(), comment="web, mobile or store"),
    ),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
    text_dates={"order_date": DATE},
    domains={"status": ("paid", "shipped", "cancelled", "pending"),
             "channel": ("web", "mobile", "store")},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    grain="one row per product line of an order",
    columns=(
        Column("order_item_id", ID, comment="line key"),
        Column("order_id", ID, comment="order of the line"),
        Column("product_id", ID, comment="product sold"),
        Column("quantity", T.IntegerType(), comment="units sold"),
        Column("unit_price", T.DecimalType(10, 2),
               comment="price billed at the time, not the catalogue price"),
    ),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),
                  ForeignKey("product_id", "products", "product_id")),
)

SHOP = DatasetSpec(
    name="shop",
    tables=(CATEGORIES, CUSTOMERS, PRODUCTS, SHOP_ORDERS, ORDER_ITEMS),
    typed_view="orders_typed",
    typed_table="shop_orders",
)
