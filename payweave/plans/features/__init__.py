"""Point-in-time payment features that use only data available when the payment was made."""
