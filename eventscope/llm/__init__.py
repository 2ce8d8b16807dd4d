"""Operators for preparing text corpora: de-duplication, filtering, mixing and tokenising."""
