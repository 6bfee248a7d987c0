"""Jobs that load charged records into the warehouse and track the outcome of every row."""
