"""Streaming jobs, with the same calling convention as those in ``plans``.

Each job processes the files that have arrived since its last run and returns its stored result. Reuse
the same ``output_dir`` to pick up new files or resume after a failure.

Sales can arrive arbitrarily late and must still be counted, so no job sets a watermark. Jobs whose state
would therefore grow with the number of orders keep it in Parquet tables rather than in executor memory.
"""
