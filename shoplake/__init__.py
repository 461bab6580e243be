"""shoplake: daily analytics for an online shop, built on Spark DataFrames.

Raw exports (orders, users, order items, products, inventory and the click-stream)
flow through bronze, silver, gold and reporting layers. Every step is an ordinary
function from DataFrame(s) to DataFrame, so Catalyst sees one declarative plan.
"""

__version__ = "0.1.0"
