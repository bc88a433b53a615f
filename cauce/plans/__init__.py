"""Jobs: each reads the tables under a base path, composes operators and returns a DataFrame.

Side outputs (files, tables, topics) are written by the job itself; figures a job
reports (row counts, schemas) go to the ``cauce`` logger.
"""
