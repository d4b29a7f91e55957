"""Incremental, restart-safe processing of arriving card movements."""
