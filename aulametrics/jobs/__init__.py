"""Ready-to-run jobs over a folder of operational tables.

Each job takes a session and the folder holding the tables (one Parquet file
per table) and returns a DataFrame.  Jobs that need the warehouse build it once
per session and folder with a full refresh into the session's working folder.
"""
