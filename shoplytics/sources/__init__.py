"""Readers and writers for the shop's exports and reports."""
