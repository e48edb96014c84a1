"""Standalone examples of each warehouse building block, applied to the full raw tables.

Use them to inspect one step of a refresh in isolation, or as templates for your own tables.
"""
