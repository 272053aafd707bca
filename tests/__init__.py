"""Test suite for caskledger."""
