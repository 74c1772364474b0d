"""Input tables with explicit schemas, and output tables written by jobs."""
