"""Named reports as jobs over a folder of shop tables.

Every job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the report as a DataFrame. Jobs that keep state or
write tables put their files under the session's ``spark.checkpoint.dir``.
"""
