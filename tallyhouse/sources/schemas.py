"""Declared schemas of the raw delivery, the staging table and the warehouse.

Column order is the table order the jobs rely on (ties in "latest row"
rankings fall back to the remaining columns in this order).
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip()
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def _schema(ddl: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type, ..."`` (no session needed)."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        depth += ch == "("
        depth -= ch == ")"
        if ch == "," and depth == 0:
            name, typ = ddl[start:i].strip().split(" ", 1)
            fields.append(T.StructField(name, _type(typ), True))
            start = i + 1
    return T.StructType(fields)


# The raw order delivery as exported by the shop system; every column nullable.
RAW_SALES = _schema(
    "order_id string, customer_id string, customer_name string, product_id string, "
    "product_name string, category string, sub_category string, salesperson_id string, "
    "salesperson_name string, order_date string, delivery_date string, order_quantity int, "
    "unit_price decimal(10,2), total_price decimal(12,2), discount decimal(5,2), "
    "return_status string, payment_method string, city string, state string, region string, "
    "loaded_at timestamp"
)

# Staging: the raw columns with both dates typed.
STAGING = _schema(
    "order_id string, customer_id string, customer_name string, product_id string, "
    "product_name string, category string, sub_category string, salesperson_id string, "
    "salesperson_name string, order_date date, delivery_date date, order_quantity int, "
    "unit_price decimal(10,2), total_price decimal(12,2), discount decimal(5,2), "
    "return_status string, payment_method string, city string, state string, region string, "
    "loaded_at timestamp"
)

DIM_CUSTOMERS = _schema(
    "customer_id string, customer_name string, city string, state string, region string"
)
DIM_PRODUCTS = _schema(
    "product_id string, product_name string, category string, sub_category string, "
    "unit_price decimal(19,4)"
)
DIM_SALESPERSON = _schema("salesperson_id string, salesperson_name string")
DIM_DATES = _schema(
    "date_id bigint, order_date date, delivery_date date, year int, month int, quarter int"
)
DIM_LOCATIONS = _schema(
    "location_id bigint, customer_id string, city string, state string, country string, region string"
)
FACT_SALES = _schema(
    "order_id string, customer_id string, product_id string, salesperson_id string, "
    "date_id bigint, order_quantity int, total_price decimal(12,2), discount decimal(5,2), "
    "return_status string"
)

# The warehouse tables as loaded from earlier deliveries.
WAREHOUSE = {
    "wh_customers": DIM_CUSTOMERS,
    "wh_products": DIM_PRODUCTS,
    "wh_salespersons": DIM_SALESPERSON,
    "wh_dates": DIM_DATES,
    "wh_locations": DIM_LOCATIONS,
    "wh_fact_sales": FACT_SALES,
}

# The tables of a newly built star, by name.
STAR = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_salesperson": DIM_SALESPERSON,
    "dim_dates": DIM_DATES,
    "dim_locations": DIM_LOCATIONS,
    "fact_sales": FACT_SALES,
    "fact_load_rejects": STAGING,
    "publish_cleaned_sales": FACT_SALES,
}

# Every table the jobs read, by name.
TABLES = {"raw_ecommerce_data": RAW_SALES, **WAREHOUSE}

# Primary key of each warehouse table.
WAREHOUSE_KEYS = {
    "wh_customers": "customer_id",
    "wh_products": "product_id",
    "wh_salespersons": "salesperson_id",
    "wh_dates": "date_id",
    "wh_locations": "location_id",
    "wh_fact_sales": "order_id",
}


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
