"""Reports on menus, customers and couriers: what sells, who returns, what was charged and paid.

Sales are summed per group before names or categories are joined, so a restaurant that
holds a large share of all sales never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.money import as_total
from larder.functions.time import date_parts, seconds_between
from larder.plans import dimensions as dims
from larder.plans import marts, reports, shred
from larder.plans.model import WarehouseModel


def restaurant_category_sales_month(sales: DataFrame, orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Revenue and quantity of closed orders per restaurant, menu category and month.

    A product has the category of the menu element its dimension row comes from, exactly
    as written; products without one form a group of their own.
    """
    keys = ["restaurant_id", "product_id", "year", "month"]
    per_product = reports.closed_sales(sales, orders).groupBy(*keys).agg(F.sum("total_sum").alias("revenue"), F.sum("count").alias("quantity"))
    categories = dims.latest_listings(menu_items, ["category"])
    return per_product.join(categories, ["restaurant_id", "product_id"], "left").groupBy("restaurant_id", "category", "year", "month").agg(
        as_total(F.sum("revenue")).alias("revenue"), F.sum("quantity").cast("long").alias("quantity")
    )


def baskets(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """restaurant_id, order_key and the sorted products of each closed order (no more than its menu holds)."""
    rows = reports.closed_sales(sales, orders)
    return rows.groupBy("restaurant_id", "order_key").agg(F.sort_array(F.collect_set("product_id")).alias("products"))


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of a restaurant's products that share an order, with its lift over chance.

    Pairs are made within one order, whose size a menu bounds, and counted before any shuffle.
    """
    singles = baskets.select("restaurant_id", F.explode("products").alias("product")).groupBy("restaurant_id", "product").agg(F.count("*").alias("n"))
    totals = baskets.groupBy("restaurant_id").agg(F.count("*").alias("orders"))
    firsts = baskets.select("restaurant_id", "products", F.posexplode("products").alias("at", "product_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = firsts.select("restaurant_id", "product_a", F.explode(later).alias("product_b"))
    counted = pairs.groupBy("restaurant_id", "product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in ("a", "b"):
        own = singles.select("restaurant_id", F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
        counted = counted.join(own, ["restaurant_id", f"product_{side}"])
    together, a, b, n = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b", "orders"))
    return counted.join(totals, "restaurant_id").select(
        "restaurant_id", "product_a", "product_b", "orders_together", "orders_a", "orders_b", (together * n / (a * b)).alias("lift")
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month."""
    month = F.trunc(F.to_date("order_ts"), "month")
    per_user = marts.closed_orders(orders).where("order_ts is not null").groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = per_user.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("m"))
    apart = (F.year("m") - F.year("cohort_month")) * 12 + F.month("m") - F.month("cohort_month")
    counted = active.groupBy("cohort_month", apart.cast("int").alias("months_since")).agg(F.count("*").alias("customers"))
    cohort = Window.partitionBy("cohort_month")  # one row per month
    sized = counted.withColumn("cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(cohort))
    return sized.select("cohort_month", "months_since", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"))


def sales_menu_price_audit(sales: DataFrame, resolved_orders: DataFrame, price_history: DataFrame) -> DataFrame:
    """Every sale with the menu price in force when its order was placed, and the difference paid.

    Intervals of one product never overlap, so each sale meets one price at most.
    """
    placed = resolved_orders.select("order_key", F.col("order_date").alias("ordered_at"))
    prices = price_history.select("restaurant_id", "product_id", "valid_from", "valid_to", F.col("price").alias("menu_price"))
    s, p = sales.join(placed, "order_key").alias("s"), prices.alias("p")
    in_force = F.expr("s.restaurant_id = p.restaurant_id and s.product_id = p.product_id and s.ordered_at >= p.valid_from and s.ordered_at < p.valid_to")
    return s.join(p, in_force, "left").select(
        "order_key", "s.product_id", "s.restaurant_id", "ordered_at", "count", "price", "menu_price",
        as_total((F.col("price") - F.col("menu_price")) * F.col("count")).alias("overcharge"),
    )


def courier_payout_statement(deliveries: DataFrame, orders: DataFrame, sales: DataFrame, couriers: DataFrame) -> DataFrame:
    """The deliveries behind each row of the courier ledger."""
    rows = marts.ledger_rows(deliveries, orders, sales)
    return rows.join(couriers.select("courier_id", "courier_name"), "courier_id", "left").select(
        "courier_id", "courier_name", "settlement_year", "settlement_month", "delivery_id", "order_key", "order_ts", "rate", "tip_sum", "order_total"
    )


def restaurant_stage_times_month(model: WarehouseModel) -> DataFrame:
    """Mean seconds that closed orders wait, cook and travel, per restaurant and month.

    Times come from the status history of the version the order dimension holds. An order
    that lacks one of two times counts, but not towards that mean.
    """
    first = dims.first_final_versions(shred.orders(model.staging.orders, stages=True), ["stage_times"])
    known = dims.resolve_orders(first, model.users, model.restaurants).where("user_known and restaurant_known")
    closed = known.where(F.col("final_status") == schemas.CLOSED)
    year, month = date_parts(F.col("update_ts"))
    t = F.col("stage_times")
    mean = lambda start, end: F.avg(seconds_between(t[start], t[end]))
    return closed.groupBy("restaurant_id", year.alias("year"), month.alias("month")).agg(
        F.count("*").alias("orders"),
        mean("OPEN", "COOKING").alias("waiting_avg"),
        mean("COOKING", "DELIVERING").alias("cooking_avg"),
        mean("DELIVERING", "CLOSED").alias("travelling_avg"),
    )
