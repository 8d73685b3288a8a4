"""Jobs and queries: cleaning, the star schema, chart tables and further analyses."""
