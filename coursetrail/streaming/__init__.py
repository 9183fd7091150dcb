"""The daily sync driven by a stream of source exports."""
