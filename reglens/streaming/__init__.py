"""Structured Streaming jobs: resumable file loads and continuously
maintained aggregates.  Progress lives in a checkpoint location, so a stopped
or failed query resumes without reloading or skipping input."""
