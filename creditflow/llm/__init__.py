"""Operators that prepare text, conversations and embeddings for model training."""
