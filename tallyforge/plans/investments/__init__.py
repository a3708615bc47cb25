"""Company funding analysis: select funding types, countries and sectors for an investor's budget."""
