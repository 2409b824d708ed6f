"""End-to-end batch jobs that chain operators and read and write persisted tables."""
