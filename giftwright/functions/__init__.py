"""Column expressions: text, dates, contact points, constituent kinds and value rules."""
