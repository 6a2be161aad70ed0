"""Additional analyses of sales, stores, customers and products.

Each analysis filters order lines only on the fields it needs: a quantity and a price for sales, a timestamp for
time-based metrics, and a matching store or customer for their attributes. Duplicate lines are not removed, returns
are subtracted, and a null attribute forms its own group. `sales_coverage` reports what is excluded.
"""
