"""End-to-end jobs composed of sources, operators and sinks: extract, transform, sync, merge and export."""
