"""Column-level building blocks: code decoders, clocks, money and classifiers.

Every function returns a ``Column`` made of built-in expressions, so it stays
inside whole-stage code generation.
"""
