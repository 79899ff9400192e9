"""Analyses that supplement the reports: metric validation, run context and workload."""
