"""Synthetic customers, products and orders at any scale, for demos and load tests.

Every value is a deterministic function of the seed and the row ID, so a seed produces the same
tables on any cluster, and a retried task regenerates the same rows.
"""
