"""Jobs: each reads the input tables from a folder and runs one task end to end.

Every job takes ``(spark, data_dir)`` plus keyword parameters that default to
the forecast's standard calendar, and returns a DataFrame.  Jobs that write
tables take an ``output`` folder; without one they write under the folder
named by ``spark.demandcast.outputDir`` or the shared checkpoint folder.
"""
