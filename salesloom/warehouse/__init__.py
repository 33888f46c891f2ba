"""Jobs that build and maintain the warehouse star schema without modifying their input files."""
