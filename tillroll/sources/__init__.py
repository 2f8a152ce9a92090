"""Readers and writers for raw tables, stored layers, reports and document collections."""
