"""Plans: the queries and jobs, each composed from sources, functions and operators."""
