"""Data sources: exports, delivered files and the order topic."""
