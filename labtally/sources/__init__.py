"""Readers for the surveillance tables, and shared storage for job output."""
