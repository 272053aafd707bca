"""Batch refresh pipeline: from CSV through bronze, silver and gold to the profit reports."""
