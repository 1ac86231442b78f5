"""DataFrame operators: staging, cohorts, facts, marts, profiling, quality and signals."""
