"""Payment allocation and receivables. Facts record a payment's method, but not its amount."""
