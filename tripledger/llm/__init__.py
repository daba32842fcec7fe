"""Text corpus preprocessing for language model training.

Operators take DataFrames with the columns listed in their docstrings and ignore all other
columns, regardless of name. `queries` applies each operator to a data directory.

Nothing else in the library depends on this package.
"""
