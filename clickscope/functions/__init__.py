"""Column expressions: calendar parts, device-string rules, value text, tokens, tests."""
