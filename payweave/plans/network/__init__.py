"""Graph analysis of money flows and risk propagation between accounts."""
