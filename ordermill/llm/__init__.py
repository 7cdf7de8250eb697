"""Text corpus preprocessing for language model training.

The operators take DataFrames and read only their documented input columns, so extra columns never
cause name collisions. Nothing else in the library depends on this package.
"""
