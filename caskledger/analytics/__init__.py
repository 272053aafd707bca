"""Profit, costing, stock, purchasing and sales analyses."""
