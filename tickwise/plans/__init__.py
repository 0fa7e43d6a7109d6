"""Named queries: each is a function of (spark, folder) returning a DataFrame.

``folder`` holds the landed tables as ``<name>.parquet``. Reference SQL for a
query, where its result can be stated in SQL, sits beside it as a constant.
"""
