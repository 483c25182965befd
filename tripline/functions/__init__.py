"""Column expressions: payload decoding and reading-validity rules."""
