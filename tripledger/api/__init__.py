"""Single-request API for a store: lookups, paginated reads and individual writes.

Results are bounded by their page limits and returned as plain rows. Rejected requests raise
`InvalidArgument`, `NotFound` or `Conflict`.
"""
