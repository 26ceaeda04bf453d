"""Preparing text for language-model training: copies, language, toxicity, mixing and tokens."""
