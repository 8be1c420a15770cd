"""Jobs over the supplier, part, customer and order tables.

In job and column names, "dealer" means supplier, "product" means part and "buyer" means customer. A line item
represents both a supplier's stock record and a purchase by the order's customer. Amounts are stored as doubles
and read as exact two-place decimals.
"""
