"""Readers for input tables and workbooks, and writers for results."""
