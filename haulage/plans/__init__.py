"""The jobs and reports, each a function from DataFrames to a DataFrame.

Every module also offers ``run_<name>(spark, root)`` entry points that read
the operational tables under ``root`` and return the result, so a job can be
scheduled on its own.
"""
