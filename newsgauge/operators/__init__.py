"""DataFrame operators: relevance, deliveries, profiles, store maintenance."""
