"""Readers for source tables, export-tree listings and region overrides."""
