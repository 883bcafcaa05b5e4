"""Tests for the corpus operators. All texts, names, numbers, addresses and keys in them are synthetic."""
