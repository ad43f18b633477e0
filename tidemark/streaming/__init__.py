"""Structured Streaming versions of the loads, which accept arbitrarily late data.

Late or duplicate rows can arrive at any time, so a watermark could never safely evict state from a state store.
The streams therefore keep their state in warehouse tables, where Spark can prune scans and split skewed keys.
"""
