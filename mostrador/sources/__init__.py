"""Data sources and storage: landing files, raw tables and the warehouse."""
