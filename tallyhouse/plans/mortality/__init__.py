"""Mortality records: cleaning, id assignment, record queries and reports."""
