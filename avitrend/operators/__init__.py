"""DataFrame operators over loaded visit and taxon record tables.

Every operator takes and returns DataFrames and adds no action of its own,
so callers can chain them into one plan and let Catalyst prune columns,
push filters and reuse shuffles.
"""
