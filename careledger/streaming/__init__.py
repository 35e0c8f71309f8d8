"""Streaming jobs that update tables incrementally as input arrives.

Each job is a class: ``start`` runs it on a landing folder, and its other methods read its tables
at any time. The ``stream_*`` functions replay stored rows through a job, as in a backfill.
"""
