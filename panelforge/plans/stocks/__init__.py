"""Monthly, firm-level, industry-level and historical views of the clean stock panel."""
