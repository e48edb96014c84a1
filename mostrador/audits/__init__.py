"""Data-quality audits. Each takes a directory of raw tables or a `Model`, such as one backed by a warehouse."""
