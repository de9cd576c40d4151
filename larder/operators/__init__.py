"""Reusable DataFrame operators.

* ``dedupe``: latest or earliest row per key (skew-safe struct aggregates).
* ``lookup``: dimension lookups (semi, anti, flagged, left) and miss reasons.
* ``merge``: keyed merges - upsert, insert-if-absent, additive, change sets, EXCEPT.
* ``cursors``: cursor filters and advances, feed cursor settings.
* ``positions``: exact 1-based positions in a total order without a single-task window.
"""
