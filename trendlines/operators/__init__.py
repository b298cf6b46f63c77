"""DataFrame operators: entities, counts, rankings, histories, the mention graph, coverage, deliveries."""
