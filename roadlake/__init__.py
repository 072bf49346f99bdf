"""Spark jobs that ingest, clean, publish and analyse road-accident records."""
