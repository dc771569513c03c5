"""DataFrame operators: sales cleaning and indicators, payment checks and rules, user records."""
