"""Unit tests for individual operators and sources, using data built in the tests."""
