"""Readers for the raw till exports and writers for result tables."""
