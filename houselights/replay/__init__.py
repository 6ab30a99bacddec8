"""Replay a log of inserts, updates and deletes as if they were applied sequentially.

Replay uses fixed-point iteration rather than row-by-row processing. A write's validation result
depends only on earlier results, so the fixed point is unique and matches sequential execution.
The modules start from provisional results, validate all writes in parallel against the history
those results imply, and repeat until convergence. The iteration count depends on the longest chain
of writes that change each other's results, not the length of the log. Chains of id changes are
resolved by pointer doubling.

Ids can change and be reused, so rows are tracked by an immutable surrogate key, `uid`. Cascading
deletes are logical: a row's validity ends at `until`, the `seq` that deletes it or one of its
parents.
"""
