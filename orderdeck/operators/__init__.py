"""Reusable DataFrame operators: one row per key, distributed positions and
buckets, checked broadcasts, spelling classes, co-occurring pairs and
connected components."""
