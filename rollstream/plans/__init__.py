"""The jobs: each reads its raw input, parses it, computes and writes.

Every job comes in layers: a function over DataFrames that does the work, a
function of ``(spark, base_dir)`` that reads the stored tables under
``base_dir`` and returns the result as a DataFrame, and (where the job
writes) a ``write_*``/``start_*`` function that takes input and output
locations.
"""
