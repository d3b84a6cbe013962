"""stagelens: find out why Spark stages are slow, and fix skewed joins, with Spark itself.

The package reads the event logs of many Spark applications as DataFrames,
rebuilds each stage's chosen attempt and its surviving tasks, profiles every
stage and reports data skew, spill and garbage-collection pressure together
with the figures behind each finding.  It also provides sort-merge, adaptive
and salted joins for tables with hot keys, checks that a mitigation leaves a
join's result unchanged, and compares runs before and after a fix.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans the work and it scales out with the
cluster.
"""

__all__ = []
