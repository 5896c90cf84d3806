"""Column-level building blocks: text cleaning, period calendar, labels and rules."""
