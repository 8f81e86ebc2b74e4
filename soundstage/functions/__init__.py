"""Column expressions: epoch-millisecond time parts, strict JSON, coercion."""
