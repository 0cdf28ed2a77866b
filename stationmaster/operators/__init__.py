"""General operators: distributed ordering and ranking, hierarchy walk, relational helpers, write path."""
