"""Repair execution: dry run, commit, rollback, resume and verification."""
