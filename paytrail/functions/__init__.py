"""Column-level codecs: strict JSON decoding of transactions and profiles, profile
serialization and the Kolkata wall-clock time text used in every message.

Everything here is a built-in Spark expression (variant parsing, higher-order functions,
datetime patterns), so decoding runs inside whole-stage code generation.
"""
