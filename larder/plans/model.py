"""The warehouse as a first full load computes it, as lazy DataFrames.

``build_model`` wires the shredded staging tables through every dimension and fact.
Nothing runs until a caller asks for a result, and Catalyst only computes the parts a
query references, so reports can be written against the model directly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from larder.plans import dimensions as dims
from larder.plans import facts, marts, shred
from larder.sources.staging import Staging


@dataclass
class WarehouseModel:
    staging: Staging

    # shredded staging
    @cached_property
    def parsed_users(self) -> DataFrame:
        return shred.users(self.staging.users)

    @cached_property
    def parsed_restaurants(self) -> DataFrame:
        return shred.restaurants(self.staging.restaurants)

    @cached_property
    def menu_items(self) -> DataFrame:
        return shred.menu_items(self.parsed_restaurants)

    @cached_property
    def parsed_orders(self) -> DataFrame:
        return shred.orders(self.staging.orders)

    @cached_property
    def parsed_couriers(self) -> DataFrame:
        return shred.couriers(self.staging.couriers)

    @cached_property
    def parsed_deliveries(self) -> DataFrame:
        return shred.deliveries(self.staging.deliveries)

    @cached_property
    def bonus_lines(self) -> DataFrame:
        return shred.bonus_lines(self.staging.events)

    # dimensions
    @cached_property
    def users(self) -> DataFrame:
        return dims.dim_users(self.parsed_users)

    @cached_property
    def restaurants(self) -> DataFrame:
        return dims.dim_restaurants(self.parsed_restaurants)

    @cached_property
    def timestamps(self) -> DataFrame:
        return dims.dim_timestamps(self.parsed_orders)

    @cached_property
    def couriers(self) -> DataFrame:
        return dims.dim_couriers(self.parsed_couriers)

    @cached_property
    def products(self) -> DataFrame:
        return dims.dim_products(self.menu_items)

    @cached_property
    def resolved_orders(self) -> DataFrame:
        first = dims.first_final_versions(self.parsed_orders, ["order_date"])
        return dims.resolve_orders(first, self.users, self.restaurants)

    @cached_property
    def orders(self) -> DataFrame:
        return dims.dim_orders(self.resolved_orders)

    # facts
    @cached_property
    def sales(self) -> DataFrame:
        return facts.fact_product_sales(self.bonus_lines, self.orders, self.products)

    @cached_property
    def first_deliveries(self) -> DataFrame:
        return facts.first_deliveries(self.parsed_deliveries)

    @cached_property
    def deliveries(self) -> DataFrame:
        return facts.fact_deliveries(self.first_deliveries, self.orders, self.couriers)

    # marts
    @cached_property
    def settlement(self) -> DataFrame:
        return marts.restaurant_settlement(self.sales, self.orders, self.restaurants)

    @cached_property
    def ledger(self) -> DataFrame:
        return marts.courier_ledger(self.deliveries, self.orders, self.sales, self.couriers)


def build_model(staging: Staging) -> WarehouseModel:
    return WarehouseModel(staging)
