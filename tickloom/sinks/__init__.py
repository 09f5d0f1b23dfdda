"""Output sinks: the per-symbol file store, catalog tables, databases and reports.

Stored files are immutable. New files are staged at a new path and become visible on commit. A sink deletes only
directories created by the same run; `superseded()` lists any others that are no longer in use.
"""
