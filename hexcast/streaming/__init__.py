"""Structured Streaming jobs.

Each job streams from tables in the `source` namespace, updates tables in the `output` namespace, and returns the
main output table. When restarted with the same `output`, a job resumes without losing or duplicating data.

Handsets upload days late and have inaccurate clocks, so no job uses a watermark: late rows are never dropped, and
results do not depend on arrival order or micro-batch boundaries.
"""
