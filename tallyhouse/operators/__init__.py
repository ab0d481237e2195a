"""Generic, domain-independent DataFrame operators.

All operators stay distributed under heavy key skew, without dropping rows.
"""
