"""Queries for updated and late-arriving orders."""
