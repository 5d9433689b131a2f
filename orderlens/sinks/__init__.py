"""Outputs: exports, API documents and delivery, layouts and stored rollups."""
