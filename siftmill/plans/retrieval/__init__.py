"""Jobs for the documentation search service."""
