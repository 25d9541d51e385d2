"""Reporting tables over the synced trade feeds: sales, payments, stock, visits and customers."""
