"""Text corpus preprocessing for language model training.

Operators take a DataFrame and the names of their input columns. Operators that add columns
overwrite existing columns of the same name; filters leave the input columns unchanged.
Nothing else in the library depends on this package.
"""
