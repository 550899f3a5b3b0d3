"""Micro-batch jobs that keep the derived tables current as events arrive."""
