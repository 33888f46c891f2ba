"""Jobs that generate seed data: sales rep plans, sample returns and a complete demo warehouse."""
