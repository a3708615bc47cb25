"""Analysis of unmet demand for airport-city rides by time and pickup point."""
