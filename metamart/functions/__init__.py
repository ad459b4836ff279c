"""Column expressions for JSON, TOML, SQL text, plain text, collections and time."""
