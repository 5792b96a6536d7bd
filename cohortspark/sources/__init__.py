"""Typed table readers, CSV exchange, the result store and the model store."""
