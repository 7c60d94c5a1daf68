"""Readers, request-payload parsing, snapshot writers and file exports."""
