"""Named queries: each takes a SparkSession and a data folder or store, and returns a DataFrame.

They are the quickest way to try out the library. The input folder is never modified: jobs that change tables run
against a scratch store initialized from the folder's tables. Decimal columns are returned as doubles.
"""
