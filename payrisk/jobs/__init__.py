"""Batch jobs that persist their results.

Each entry point takes ``(spark, source)``, optional settings and ``output_dir``, and returns the
data it wrote. Without ``output_dir`` it performs a trial run in a new directory under the shared
scratch space. All jobs are idempotent: reruns and restarts never create duplicates.
"""
