"""Column expressions: text cleaning, time parsing, rates, tiers and distances."""
