"""Shared test data builders, naive reference implementations and comparison helpers."""
