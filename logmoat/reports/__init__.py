"""Summaries, rankings and documents for analysts, built from operator output."""
