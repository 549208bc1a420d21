"""Change history of accounts and their risk flags."""
