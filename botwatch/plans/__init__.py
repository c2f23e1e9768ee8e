"""Named jobs over a folder of pipeline tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns a DataFrame. Jobs that must leave a table behind write it
under a new folder below ``spark.checkpoint.dir`` and return what they wrote.
"""
