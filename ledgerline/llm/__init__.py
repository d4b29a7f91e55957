"""Operators for preparing text corpora: filtering, scoring, de-duplication, mixing and encoding."""
