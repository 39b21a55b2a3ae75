"""Readers, ingestion and validation of the raw price files, and sinks."""
