"""Preparation of language-model training data: extraction, filtering, de-duplication, packing and archives."""
