"""Column expressions: tokenizers, strict JSON objects, log times and dates."""
