"""Operators on training text: tokens, shards, scores, copies, filters, search and archives."""
