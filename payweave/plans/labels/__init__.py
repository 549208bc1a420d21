"""Process delayed fraud labels, which arrive one to two months after the payment."""
