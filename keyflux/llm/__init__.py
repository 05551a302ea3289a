"""Operators for preparing language-model training data: privacy, safety, duplicates, mixing and sharding."""
