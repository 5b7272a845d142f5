"""Jobs that build the five namespaces from the warehouse and audit their input data."""
