"""Named jobs that run on a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Plans never modify their input: load and streaming plans write to an isolated warehouse in the shared scratch
directory, which makes them dry runs of the real jobs. ``python -m tariffmill plan --help`` lists them.
"""
