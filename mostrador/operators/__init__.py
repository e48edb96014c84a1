"""Reusable DataFrame operators, all designed to tolerate heavy key skew."""
