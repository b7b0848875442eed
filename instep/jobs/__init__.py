"""Prebuilt jobs that read tables from a landing zone directory.

Every job takes a Spark session and that directory, and returns its result as a DataFrame. Jobs that
write data also take an `output_dir` and resume from any state stored there. If it is omitted, they
write to a new directory in the shared scratch space.

A `.sql` file next to a job is its DuckDB reference query; the tests compare the two results.
"""
