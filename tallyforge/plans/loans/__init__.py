"""Consumer loan portfolio analysis: data cleaning, charts and default risk factors."""
