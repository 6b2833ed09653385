"""DataFrame operators of the customer-value analytics."""
