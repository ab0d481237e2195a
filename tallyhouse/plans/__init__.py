"""Reports, checks and estimates, implemented as DataFrame transformations.

They make only three assumptions: ``customer_id`` is unique in customers, ``product_id`` is unique
in products, and order rows with the same ``order_id`` are exact duplicates. Any other value may be null
or out of range. Strings are grouped without normalization, and null keys form their own group.

The ``sql`` directory has a DuckDB SQL reference query for every exact result; the tests compare the two.
"""
