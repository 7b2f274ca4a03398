"""Jobs for a shop's customers, products, orders and order lines."""

from tallyhouse.shop.orders import delete_cascade_customers, shop_validated_load

__all__ = [
    "delete_cascade_customers",
    "shop_validated_load",
]
