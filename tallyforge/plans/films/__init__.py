"""Box-office analysis of revenue records, lead actors and verdicts."""
