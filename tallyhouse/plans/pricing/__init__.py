"""Price suggestions for invoice lines: data, baselines, model and release."""
