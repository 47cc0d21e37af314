"""Read-only queries. Each takes a SparkSession and a table source, and returns a DataFrame.

Revenue always means completed orders. A customer, product or order is *known* if its id exists in its table; the
tables are copied independently from the shop's database, so referential integrity is not guaranteed.

Facts are aggregated before being joined to a dimension wherever the result allows it, which avoids hot-key skew.
Plain windows are used only on groups of bounded size, such as aggregates by calendar period, category or code. All
other ordering goes through ``tillbook.operators.ordered``.
"""
