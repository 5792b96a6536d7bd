"""Code sets, lookups and column expressions shared by the operators."""
