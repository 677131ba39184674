"""Readers and writers for the source tables, landing documents and models."""
