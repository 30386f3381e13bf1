"""Readers and writers for input tables, published outputs, persisted state and external systems."""
