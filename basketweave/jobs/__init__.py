"""End-to-end jobs that read input paths and write output directories. Most also return the result as a DataFrame.

An input path points to text files or a Parquet archive of raw lines. A job writes only to subdirectories
of its output path, such as ``report`` and ``quarantine``, and a rerun overwrites only those.
With ``strict``, an invalid input line fails the job instead of being quarantined.
"""
