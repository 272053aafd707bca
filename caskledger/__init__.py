"""Spark jobs for profit and margin analytics in beverage distribution."""
