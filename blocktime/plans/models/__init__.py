"""Models of delays, cancellations and traffic. Predictive models are evaluated on held-out dates."""
