"""Read input files and write tables idempotently, so that an interrupted job can be safely rerun."""
