"""Runnable jobs: each takes (spark, base_dir), reads the tables it needs
from ``base_dir`` and returns the result DataFrame."""
