"""Readers that turn landed raw inputs into typed, checked records."""
