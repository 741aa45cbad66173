"""Composed jobs: the report-to-upload flow and one named job per output table."""
