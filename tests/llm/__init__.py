"""Tests for the corpus operators. All generated texts, addresses and numbers are synthetic."""
