"""The warehouse's queries and load jobs.

Every query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
raw tables of ``tables_dir`` and returns its result lazily; the caller decides
whether to show, collect or write it.  Load jobs that also write tables take
an explicit output folder.
"""
