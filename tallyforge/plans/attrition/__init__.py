"""Employee attrition analysis and prediction from staff records and badge times."""
