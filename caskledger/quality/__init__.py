"""Data quality checks that assess the reliability of the reported figures."""
