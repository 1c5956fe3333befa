"""Jobs over a snapshot folder of registry tables.

Each job function takes ``(spark, tables_dir)``, reads the tables it needs
from that folder and returns a lazy DataFrame (jobs that publish tables write
first and return what they read back or report).
"""
