"""End-to-end plans: ingest, report, refresh and rebuild, each one lazy Spark plan per phase."""
