"""Jobs and queries of the racing model, composed from the generic operators."""
