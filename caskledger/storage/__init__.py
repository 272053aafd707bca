"""Atomically published layers and scratch space on shared storage."""
