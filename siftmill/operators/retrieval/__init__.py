"""Retrieval operators for page chunking, indexing, ranking, answer generation and evaluation."""
