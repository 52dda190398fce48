"""Account fit scoring and offer selection for the field-service product."""
