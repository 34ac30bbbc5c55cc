"""Operators that prepare text for training language models: one module for each operator.

Every module has a general operator, which takes DataFrames or columns, and a ``run_*`` function,
which applies it to the tables under a folder. Nothing outside this subpackage imports it.
"""
