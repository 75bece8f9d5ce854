"""Batch jobs that apply the operators, maintain stored tables and logs, and report metrics."""
