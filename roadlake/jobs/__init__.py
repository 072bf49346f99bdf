"""Batch jobs. Each reads its inputs, writes to an output location and reports the result."""
