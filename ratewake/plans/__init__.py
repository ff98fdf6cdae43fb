"""Tables and jobs for the rate study, built from the operators.

Each result is computed by a function that takes ``(spark, data_dir)`` and reads its input tables
from that directory. Jobs that write output also take ``out_dir``. Shared transformations are plain
DataFrame functions, so they also work on catalog tables.
"""
