"""Readers and writers: input tables, files, stored outputs and reports."""
