"""Shared column expressions that define the rules for ratings, genres, dates and numbers."""
