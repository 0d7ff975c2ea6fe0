"""Reusable relational building blocks the jobs are composed of."""
