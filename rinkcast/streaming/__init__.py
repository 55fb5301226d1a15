"""Structured Streaming jobs that keep stored tables up to date during a season.

Functions that take an inbox process the files that arrived since their last run and then stop, so
they can run on any schedule. Jobs that take a ``data_dir`` replay a stored table through one of
these functions in several deliveries, as in a backfill. No job sets a watermark, because
corrections arrive weeks late and must not be dropped.
"""
