"""Column -> Column building blocks: parsing, rules, standardisation, aggregates."""
