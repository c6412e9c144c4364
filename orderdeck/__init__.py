"""orderdeck: an order and delivery warehouse on Spark.

Order lines arrive as weekly extracts (or raw CSV uploads). orderdeck turns
them into a star schema (calendar, customer, product, region and
shipping-mode dimensions around an order-line fact table), audits the load,
and computes the sales, delivery, customer, product and logistics reports a
supply-chain dashboard reads. Everything is expressed with DataFrame
operations so Catalyst plans it and the work spreads over the cluster.
"""

from orderdeck.plans.star import Star, build_star

__all__ = ["Star", "build_star"]
