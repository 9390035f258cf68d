"""Supplier, order, price and stock analytics."""
