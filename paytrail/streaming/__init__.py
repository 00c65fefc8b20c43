"""Structured Streaming jobs: the stateful count trigger, the profile builder, the profile
loader and the transaction archive load."""
