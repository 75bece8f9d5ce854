"""Test helpers: result comparisons, row builders and brute-force reference implementations."""
