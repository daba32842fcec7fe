"""DataFrame transformations that do not read from or write to a store.

Operators that reuse an intermediate result materialize it eagerly in the shared directory.
"""
