"""Validation, overlap detection and generation of repair rules."""
