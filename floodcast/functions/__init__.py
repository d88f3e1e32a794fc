"""Column expressions: text normalisation, parsing of times, dates, codes and amounts."""
