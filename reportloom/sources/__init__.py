"""Readers for landed report files, study-database exports and the form dictionaries."""
