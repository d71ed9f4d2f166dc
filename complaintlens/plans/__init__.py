"""Runnable jobs (one per query) and the workflows that chain them."""
