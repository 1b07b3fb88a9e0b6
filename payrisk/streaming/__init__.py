"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late-arriving rows are always processed, so no job uses a watermark. All state is stored in the job's
own Parquet tables, where it uses no executor memory and is committed together with the results.

Each entry point takes the same arguments as a batch job, plus a ``pace`` trigger configuration.
Restarting a job with the same ``output_dir`` resumes it where it stopped.
"""
