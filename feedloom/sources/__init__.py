"""Data sources: the feed service, landed responses, stored tables and database catalogs."""
