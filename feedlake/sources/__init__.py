"""Readers: landing tables, forecast payloads, reading CSV rows, request windows and fetches."""
