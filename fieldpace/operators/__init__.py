"""Transformations from DataFrames to DataFrames. They know nothing of where inputs and outputs lie.

Most are lazy. Those that reuse a costly intermediate result stage it, and so run jobs when called.
"""
