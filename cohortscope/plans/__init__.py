"""Plans: the model graph, end-to-end jobs and the functions behind each named query."""
