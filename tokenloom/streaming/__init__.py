"""Incremental admission of arriving documents into byte budgets."""
